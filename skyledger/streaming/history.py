"""Streaming load of history responses into a star schema with deduplicated facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from skyledger.functions.times import parse_local_timestamp
from skyledger.operators.ranking import first_per_key
from skyledger.operators.readings import has_place
from skyledger.plans.quarantine import get_quarantine_table, sorted_out
from skyledger.plans.star import FACT_MEASURES, Star, with_district_keys
from skyledger.schemas import HISTORY_RESPONSES
from skyledger.sources.history import check_history, explode_hours
from skyledger.streaming.feed import Feed
from skyledger.warehouse import Warehouse, writing_together

_FACT_KEY = ("district_id", "time_recorded")
_PRECEDENCE = ("fetched_at", "response_id", "position")
# Every batch reads both dimensions, so compact them once they accumulate this many batches.
_DIMENSION_BATCHES = 16


class HistoryStarFeed(Feed):
    """Maintains both dimensions and upserts one fact per district and hour from the latest response."""

    landed_columns = HISTORY_RESPONSES

    def __init__(self, warehouse: Warehouse, schema: str = "live"):
        super().__init__(warehouse.dated_table(f"{schema}.fact_hours", "time_recorded"))
        self.star = Star(warehouse, schema)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        with sorted_out(check_history(batch_df)) as (
            valid,
            rejected,
        ), writing_together():
            keyed_responses = with_district_keys(
                valid.select("*", "location.*").filter(has_place())
            )
            candidates = (
                explode_hours(keyed_responses, "district_id", *_PRECEDENCE)
                .withColumn("time_recorded", parse_local_timestamp("time"))
                .filter(col("time_recorded").isNotNull())
                .select(*_FACT_KEY, *_PRECEDENCE, *FACT_MEASURES)
            )
            days = []
            if self.table.exists():
                days = self.table.days_of(candidates)
                candidates = candidates.unionByName(self.table.read(days))
            latest_facts = first_per_key(
                candidates, _FACT_KEY, [desc(name) for name in _PRECEDENCE]
            )

            get_quarantine_table(self.table, "responses").append(rejected, batch_id)
            self.star.extend_dimensions(keyed_responses)
            self.table.replace_days(latest_facts, days, batch_id)
        for dimension in (self.star.countries, self.star.districts):
            dimension.compact(_DIMENSION_BATCHES)
            dimension.shed()

    def read(self) -> DataFrame:
        return self.table.read().drop("fetched_at", "position")
