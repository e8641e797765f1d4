"""Sessionization of polls into periods of uninterrupted polling per watched location."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyledger.functions.times import floor_to_multiple, to_seconds
from skyledger.schemas import INTEGER, TEXT, TIMESTAMP_NTZ, columns
from skyledger.streaming.feed import LedgerFeed
from skyledger.warehouse import Warehouse

MAX_GAP = timedelta(minutes=45)
LATE_AFTER = timedelta(minutes=30)


class PollSessionFeed(LedgerFeed):
    """Maintains sessions of successful polls per location. A late poll can merge two sessions.

    Sessions are partitioned by end date, so those that ended before a batch are not read.
    """

    def __init__(
        self, warehouse: Warehouse, watch_list: DataFrame, table: str = "live.sessions"
    ):
        super().__init__(warehouse.dated_table(table, "last_poll_at"))
        self._searches = watch_list.select("location_id", "q")
        self.table.create(
            columns(
                location_id=INTEGER,
                q=TEXT,
                first_poll_at=TIMESTAMP_NTZ,
                last_poll_at=TIMESTAMP_NTZ,
                polls=INTEGER,
                late_polls=INTEGER,
            )
        )

    def extract(self, polls: DataFrame) -> DataFrame:
        successful_polls = polls.filter(col("http_status") == 200)
        return successful_polls.select(
            "poll_id", "polled_at", "location_id", "landed_at"
        )

    def update(self, new_polls: DataFrame, first_day: date, batch_id: str) -> None:
        polled_at = col("polled_at")
        poll_intervals = new_polls.select(
            "location_id",
            polled_at.alias("first_poll_at"),
            polled_at.alias("last_poll_at"),
            lit(1).alias("polls"),
            (col("landed_at") > polled_at + LATE_AFTER).cast("int").alias("late_polls"),
            floor_to_multiple(to_seconds(polled_at), MAX_GAP.seconds).alias("stretch"),
        )
        days = self.table.days(since=first_day - timedelta(days=1))
        # Polls in the same MAX_GAP-wide time bucket always share a session. Pre-aggregating them
        # reduces even the busiest location to a few dozen rows per day.
        intervals = _aggregate_sessions(poll_intervals).unionByName(
            self.table.read(days).drop("q")
        )
        sessions = _merge_intervals(intervals).join(
            self._searches, "location_id", "left"
        )
        self.table.replace_days(sessions, days, batch_id)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each location's intervals that overlap or are at most ``MAX_GAP`` apart."""
    window = Window.partitionBy("location_id").orderBy("first_poll_at", "last_poll_at")
    max_previous_end = F.max("last_poll_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = when(
        col("first_poll_at") <= max_previous_end + MAX_GAP, 0
    ).otherwise(1)
    return _aggregate_sessions(
        intervals.withColumn("stretch", F.sum(starts_session).over(window))
    )


def _aggregate_sessions(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("location_id", "stretch")
        .agg(
            F.min("first_poll_at").alias("first_poll_at"),
            F.max("last_poll_at").alias("last_poll_at"),
            F.sum("polls").alias("polls"),
            F.sum("late_polls").alias("late_polls"),
        )
        .drop("stretch")
    )
