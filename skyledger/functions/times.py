"""Local timestamp, epoch and time zone helpers.

All timestamps stay in ``timestamp_ntz``. Spark's zone-aware timestamps, ``date_trunc`` and
``timestampdiff`` use the session time zone and would shift times in a daylight saving gap.
"""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    lit,
    pmod,
    try_element_at,
    when,
)

from skyledger.functions.sql_text import collection_literal, sql_list

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
# Polling interval for current conditions.
TICK = 30 * MINUTE

# Epoch bounds, in seconds, for the years 1 to 9999.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799

_UNIX_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?\z"

# IANA names missing from Java's time zone list, mapped to their canonical zones.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def parse_local_timestamp_sql(col_name: str) -> str:
    """Return the SQL for :func:`parse_local_timestamp`, for use in view definitions."""
    return f"CASE WHEN {col_name} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({col_name} AS timestamp_ntz) END"


def parse_local_timestamp(col_name: str) -> Column:
    """Parse a ``year-month-day hour:minute`` column, returning null for invalid timestamps.

    Leading zeros are optional in every field except the year.
    """
    return expr(parse_local_timestamp_sql(col_name))


def start_of_day(day: date) -> Column:
    """Return midnight on the given day as a local timestamp."""
    return lit(day).cast("timestamp_ntz")


def to_seconds(timestamp: Column) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01 00:00, truncated toward zero."""
    return (timestamp - expr(_UNIX_EPOCH_SQL)).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Invert :func:`to_seconds`, returning null outside the years 1 to 9999."""
    valid_seconds = when(seconds.between(MIN_EPOCH, MAX_EPOCH), seconds)
    return expr(_UNIX_EPOCH_SQL) + valid_seconds * expr("INTERVAL '1' SECOND")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def epoch_to_local_timestamp(epoch: Column, timezone: Column) -> Column:
    """Convert epoch seconds to a local timestamp in ``timezone``."""
    return convert_timezone(lit("UTC"), timezone, from_seconds(epoch))


def resolve_timezone(spark: SparkSession, col_name: str) -> Column:
    """Resolve a column to a usable time zone ID, or null if it is not an exact IANA name.

    Spark itself also accepts offsets and abbreviations, and fails the job on any other value.
    """
    jvm = spark.sparkContext._jvm
    zone_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones_sql = sql_list(
        zone for zone in sorted(zone_ids) if not zone.startswith("SystemV/")
    )
    canonical_zone = try_element_at(
        collection_literal(_TIMEZONE_ALIASES, "map<string, string>"), col_name
    )
    return when(expr(f"{col_name} IN ({zones_sql})"), col(col_name)).otherwise(
        canonical_zone
    )
