"""Range validation and normalisation for weather measurements."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, trim, when

from skyledger.schemas import POLLUTANTS

# Inclusive (min, max) bounds. Sentinel values such as -999 fall outside them.
PLAUSIBLE_RANGES = {
    "temp_c": (-90, 60),
    "temperature_c": (-90, 60),
    "humidity": (0, 100),
    "cloud": (0, 100),
    "pressure_mb": (850, 1100),
    "wind_kph": (0, 410),
    "wind_degree": (0, 360),
    "precip_mm": (0, math.inf),
    "chance_of_rain": (0, 100),
    "chance_of_snow": (0, 100),
    "lat": (-90, 90),
    "lon": (-180, 180),
    **dict.fromkeys(POLLUTANTS, (0, math.inf)),
}


def is_plausible(col_name: str) -> Column:
    """Check whether a column is within its plausible range. Null input returns null."""
    return col(col_name).between(*PLAUSIBLE_RANGES[col_name])


def null_if_implausible(col_name: str) -> Column:
    """Replace a column's out-of-range values with null."""
    return when(is_plausible(col_name), col(col_name))


def sky(condition_text: Column) -> Column:
    """Trim and lowercase a sky condition, returning null if it is empty."""
    return nullif(lower(trim(condition_text)), lit(""))
