"""Streaming tables of current conditions, built from the half-hourly polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skyledger.functions.times import DAY, MAX_EPOCH
from skyledger.operators.joins import exclude_existing_keys
from skyledger.operators.ranking import first_per_key
from skyledger.operators.readings import SNAPSHOT_KEY
from skyledger.plans.quarantine import get_quarantine_table, sorted_out
from skyledger.plans.snapshot_load import number_snapshots
from skyledger.schemas import (
    CONDITIONS,
    DECLARED_SNAPSHOTS,
    INTEGER,
    SNAPSHOT_PLACE,
    columns,
    concat_schemas,
)
from skyledger.sources.documents import filter_usable
from skyledger.sources.polls import check_polls, check_snapshots, deduplicate_polls
from skyledger.streaming.feed import Feed
from skyledger.warehouse import Warehouse, cached, writing_together


class SnapshotFeed(Feed):
    """Appends each valid poll to the snapshot table exactly once, with increasing IDs."""

    def __init__(self, warehouse: Warehouse, table: str = "live.weather_data"):
        super().__init__(warehouse.dated_table(table, "localtime"))
        self.table.create(concat_schemas(columns(poll_id=INTEGER), DECLARED_SNAPSHOTS))

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        with sorted_out(check_snapshots(deduplicate_polls(batch_df))) as (
            valid,
            rejected,
        ):
            new_polls = exclude_existing_keys(
                valid, self.table.read(self.table.days_of(valid)), ["poll_id"]
            )
            snapshots = number_snapshots(new_polls, after=self.table.last_serial("id"))
            with writing_together():
                get_quarantine_table(self.table, "polls").append(rejected, batch_id)
                self.table.append(snapshots.drop("polled_at"), batch_id)


class DistinctReadingsFeed(Feed):
    """Stores readings deduplicated across polls. A corrected reading is appended as a new row."""

    COLUMNS = (
        *SNAPSHOT_KEY,
        "temperature_c",
        "humidity",
        "pressure_mb",
        "wind_kph",
        "condition_text",
        "pm2_5",
    )

    def __init__(self, warehouse: Warehouse, table: str = "live.distinct_readings"):
        clamped_epoch = f"least(greatest(last_updated_epoch, 0), {MAX_EPOCH})"
        super().__init__(
            warehouse.dated_table(
                table, f"date_from_unix_date({clamped_epoch} DIV {DAY})"
            )
        )
        self.table.create(
            columns(**{name: CONDITIONS[name].dataType for name in self.COLUMNS})
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(_select_keyed_polls(batch_df).select(*self.COLUMNS)) as incoming:
            existing = self.table.read(self.table.days_of(incoming))
            self.table.append(
                exclude_existing_keys(incoming.distinct(), existing, self.COLUMNS),
                batch_id,
            )


class LatestConditionsFeed(Feed):
    """Maintains the latest reading per location. A late-arriving older reading never replaces it.

    Each polling cycle covers nearly every location, so the table is fully overwritten.
    """

    READING = (
        "last_updated_epoch",
        "temperature_c",
        "humidity",
        "wind_kph",
        "condition_text",
        "pm2_5",
        "us_epa_index",
    )

    def __init__(self, warehouse: Warehouse, table: str = "live.latest_conditions"):
        super().__init__(warehouse.table(table))

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        candidates = _select_keyed_polls(batch_df).select(
            *SNAPSHOT_PLACE, "country", "poll_id", "polled_at", *self.READING
        )
        if self.table.exists():
            candidates = candidates.unionByName(self.table.read())
        newest_first = [
            desc(name) for name in ("last_updated_epoch", "polled_at", "poll_id")
        ]
        self.table.overwrite(
            first_per_key(candidates, SNAPSHOT_PLACE, newest_first), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("polled_at")


def _select_keyed_polls(polls: DataFrame) -> DataFrame:
    """Return the valid polls with a non-null snapshot key (location and measurement time)."""
    return filter_usable(check_polls(polls)).dropna(subset=list(SNAPSHOT_KEY))
