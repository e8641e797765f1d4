"""Parsing of history responses, each holding one day of hourly readings for one location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from skyledger.schemas import HOUR, LOCATION
from skyledger.sources.documents import (
    Section,
    check_bodies,
    schema_from_dotted_paths,
    filter_usable,
)

# JSON path of each column within an hour object. All but two match the column name.
_HOUR_JSON_PATHS = {name: name for name in HOUR.names} | {
    "condition_text": "condition.text",
    "condition_icon": "condition.icon",
}

LOCATION_SECTION = Section("location", ("location",), LOCATION)
HOURS_SECTION = Section(
    "hours",
    ("forecast", "forecastday", 0, "hour"),
    schema_from_dotted_paths(
        {_HOUR_JSON_PATHS[field.name]: field.dataType for field in HOUR}
    ),
    is_list=True,
)


def check_history(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict``, ``location`` and the ``hours`` of its first forecast day."""
    return check_bodies(responses, [LOCATION_SECTION, HOURS_SECTION])


def explode_hours(checked: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each valid response into one raw row per hour, with ``passthrough_columns`` first.

    These may include ``position``, the hour's array index. Timestamps remain strings.
    """
    hours = filter_usable(checked).select(
        "*", posexplode("hours").alias("position", "hour")
    )
    select_exprs = (f"hour.{path} AS {name}" for name, path in _HOUR_JSON_PATHS.items())
    return hours.selectExpr(*passthrough_columns, "location.*", *select_exprs)
