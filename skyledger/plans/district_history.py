"""A slowly changing dimension (SCD Type 2) of each place's country and region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from skyledger.functions.times import WEEK, floor_to_multiple
from skyledger.operators.numbering import number_per_key
from skyledger.operators.ranking import max_per_key
from skyledger.operators.runs import find_runs
from skyledger.schemas import PLACE

VERSIONS_TABLE = "transformed.dim_district_versions"


def build_place_versions(raw: DataFrame) -> DataFrame:
    """Return one row for each period in which a place's country and region were unchanged.

    A version is valid from the response that first reported it until one that reports a change.
    Reverting to an earlier state creates a new version. Conflicts within a response are resolved
    by taking the maximum (country, region).
    """
    response_key = [*PLACE, "localtime_epoch"]
    states = max_per_key(
        raw.dropna(subset=response_key), response_key, ["country", "region"]
    )
    epoch = col("localtime_epoch")
    state = struct("country", "region")
    runs = find_runs(
        states, PLACE, at=epoch, block=floor_to_multiple(epoch, WEEK), state=state
    )
    versions = number_per_key(
        runs, PLACE, "first", floor_to_multiple(col("first"), WEEK), "version_no"
    )
    return versions.select(
        *PLACE,
        "version_no",
        "state.country",
        "state.region",
        col("first").alias("from_epoch"),
        col("next").alias("to_epoch"),
        col("next").isNull().alias("is_current"),
    )
