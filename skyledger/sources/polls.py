"""Parsing of polls, each holding the current conditions and air quality for one location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from skyledger.functions.sql_text import quoted
from skyledger.functions.times import epoch_to_local_timestamp, parse_local_timestamp
from skyledger.schemas import (
    CONDITIONS,
    LOCATION,
    POLLUTANTS,
    SNAPSHOT_TEXT_LIMITS,
    TEXT,
)
from skyledger.sources.documents import (
    OK,
    Section,
    check_bodies,
    schema_from_dotted_paths,
)

TIME_COLUMNS = ("localtime", "last_updated")

# JSON path of each column within a body. Unless overridden, the key matches the column name.
_JSON_PATHS = {
    name: f"location.{name}" if name in LOCATION.names else f"current.{name}"
    for name in CONDITIONS.names
} | {
    "location_name": "location.name",
    "temperature_c": "current.temp_c",
    "temperature_f": "current.temp_f",
    "condition_text": "current.condition.text",
    "condition_code": "current.condition.code",
    **{name: f"current.air_quality.{name}" for name in POLLUTANTS},
    "us_epa_index": "current.air_quality.us-epa-index",
    "gb_defra_index": "current.air_quality.gb-defra-index",
}

WEATHER_COLUMNS = tuple(
    name for name, path in _JSON_PATHS.items() if ".air_quality." not in path
)
AIR_COLUMNS = tuple(name for name in _JSON_PATHS if name not in WEATHER_COLUMNS)


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate redelivered polls by ``poll_id``."""
    return polls.dropDuplicates(["poll_id"])


def check_polls(
    polls: DataFrame, names: Sequence[str] = tuple(_JSON_PATHS)
) -> DataFrame:
    """Add each poll's ``verdict`` and the named columns from its body. Both timestamps remain strings.

    Only the JSON fields for ``names`` can cause a ``wrong_type`` verdict.
    """
    body_schema = schema_from_dotted_paths(
        {
            _JSON_PATHS[name]: (
                TEXT if name in TIME_COLUMNS else CONDITIONS[name].dataType
            )
            for name in names
        }
    )
    sections = [
        Section(key, (key,), body_schema[key].dataType)
        for key in ("location", "current")
    ]
    select_exprs = (
        f"{'.'.join(map(quoted, _JSON_PATHS[name].split('.')))} AS {name}"
        for name in names
    )
    return check_bodies(polls, sections).selectExpr(
        *polls.columns, "verdict", *select_exprs
    )


def check_snapshots(polls: DataFrame) -> DataFrame:
    """Run :func:`check_polls`, then parse timestamps and check string lengths for the snapshot table.

    Adds the verdicts ``bad_time`` and ``too_long``.
    """
    parsed = check_polls(polls).withColumns(
        {name: parse_local_timestamp(name) for name in TIME_COLUMNS}
    )
    bad_time = " OR ".join(f"{name} IS NULL" for name in TIME_COLUMNS)
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in SNAPSHOT_TEXT_LIMITS.items()
    )
    return parsed.withColumn(
        "verdict",
        when(col("verdict") != OK, col("verdict"))
        .when(expr(bad_time), "bad_time")
        .when(expr(too_long), "too_long")
        .otherwise(OK),
    )


def check_weather(polls: DataFrame, time_zone: Column) -> DataFrame:
    """Run :func:`check_polls` without air quality, deriving both timestamps from their epoch columns."""
    timestamps = {
        name: epoch_to_local_timestamp(col(f"{name}_epoch"), time_zone)
        for name in TIME_COLUMNS
    }
    return check_polls(polls, WEATHER_COLUMNS).withColumns(timestamps)
