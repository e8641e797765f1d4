"""Watch list checks for redundant and stale searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from skyledger.functions.times import to_seconds
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import max_per_key
from skyledger.operators.readings import has_place
from skyledger.schemas import PLACE
from skyledger.sources.documents import filter_usable
from skyledger.sources.history import check_history
from skyledger.sources.polls import check_polls
from skyledger.warehouse import checkpoint


def duplicates(watch_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Return active searches whose latest response resolves to the same place as an older search.

    Each duplicate costs one API call per day and stores the place's hourly rows again.
    ``covered_by`` is the search with the lowest id for that place.
    """
    located = (
        filter_usable(check_history(responses))
        .select("*", "location.*")
        .filter(has_place())
    )
    latest = max_per_key(
        located, ["location_id"], ["fetched_at", "response_id", *PLACE]
    )
    active = watch_list.filter("active").join(latest, "location_id")
    resolved = checkpoint(active.select("location_id", "q", *PLACE))
    per_place = resolved.groupBy(*PLACE).agg(
        F.min("location_id").alias("covered_by"), count("*").alias("searches")
    )
    overlapping = join_lookup(
        resolved, checkpoint(per_place.filter("searches > 1")), PLACE
    )
    redundant = overlapping.filter("location_id <> covered_by")
    return redundant.select(*resolved.columns, "covered_by", "searches")


def freshness(
    watch_list: DataFrame, responses: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the last valid response time and its lag for each watched search and feed.

    Lag is relative to the feed's latest call. Both are null if a search has no valid response.
    """
    history = _compute_search_lags(
        watch_list.filter("active"), responses, check_history(responses), "fetched_at"
    )
    current = _compute_search_lags(
        watch_list.filter("polled"), deliveries, check_polls(deliveries), "polled_at"
    )
    return history.selectExpr("'history' AS feed", "*").union(
        current.selectExpr("'current'", "*")
    )


def _compute_search_lags(
    searches: DataFrame, calls: DataFrame, validated: DataFrame, time_col: str
) -> DataFrame:
    last_call_epoch = calls.agg(to_seconds(F.max(time_col))).first()[0]
    last_valid = (
        filter_usable(validated)
        .groupBy("location_id")
        .agg(F.max(time_col).alias("last_usable_at"))
    )
    return (
        searches.select("location_id", "q")
        .join(last_valid, "location_id", "left")
        .withColumn(
            "lag_seconds", lit(last_call_epoch) - to_seconds(col("last_usable_at"))
        )
    )
