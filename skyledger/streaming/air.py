"""Streaming air quality metrics and alerts, built from the half-hourly polls."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, struct, when

from skyledger.functions.measures import is_plausible
from skyledger.functions.times import HOUR, floor_to_multiple, from_seconds, to_seconds
from skyledger.operators.joins import join_lookup
from skyledger.operators.runs import find_runs
from skyledger.schemas import INTEGER, NUMBER, TEXT, TIMESTAMP_NTZ, columns
from skyledger.sources.documents import filter_usable
from skyledger.sources.polls import check_polls
from skyledger.streaming.feed import LedgerFeed
from skyledger.warehouse import Warehouse, checkpoint

WINDOW_HOURS = 3
RAISE_AT_INDEX = 4
CLEAR_AT_INDEX = 2

# Inclusive bounds, in epoch seconds, of the years 1970 to 2999.
_VALID_EPOCH_RANGE = (0, 32_503_679_999)


class CountryDustFeed(LedgerFeed):
    """Aggregates PM2.5 per country over three-hour sliding windows that start on each UTC hour."""

    def __init__(self, warehouse: Warehouse, table: str = "live.country_dust"):
        super().__init__(warehouse.dated_table(table, "window_start"))
        self.table.create(
            columns(
                country=TEXT,
                window_start=TIMESTAMP_NTZ,
                polls=INTEGER,
                mean_pm2_5=NUMBER,
                max_pm2_5=NUMBER,
                sum_pm2_5=NUMBER,
            )
        )

    def extract(self, polls: DataFrame) -> DataFrame:
        return (
            filter_usable(check_polls(polls))
            .filter(col("country").isNotNull() & is_plausible("pm2_5"))
            .filter(col("last_updated_epoch").between(*_VALID_EPOCH_RANGE))
            .select("poll_id", "polled_at", "country", "last_updated_epoch", "pm2_5")
        )

    def update(self, new_polls: DataFrame, first_day: date, batch_id: str) -> None:
        hour = floor_to_multiple(col("last_updated_epoch"), HOUR)
        window_starts = array(
            *(from_seconds(hour - offset * HOUR) for offset in range(WINDOW_HOURS))
        )
        increments = new_polls.select(
            "country",
            explode(window_starts).alias("window_start"),
            lit(1).alias("polls"),
            col("pm2_5").alias("max_pm2_5"),
            col("pm2_5").alias("sum_pm2_5"),
        )
        days = self.table.days_of(increments)
        windows = (
            increments.unionByName(self.table.read(days).drop("mean_pm2_5"))
            .groupBy("country", "window_start")
            .agg(
                F.sum("polls").alias("polls"),
                F.max("max_pm2_5").alias("max_pm2_5"),
                F.sum("sum_pm2_5").alias("sum_pm2_5"),
            )
            .withColumn("mean_pm2_5", col("sum_pm2_5") / col("polls"))
        )
        self.table.replace_days(windows, days, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("sum_pm2_5")


class AirAlertFeed(LedgerFeed):
    """Maintains one alert per period of unhealthy air at each watched location.

    In-order polls extend an open alert from its stored count and worst index. A late poll can split
    or shift alerts, so open and recently cleared alerts are recomputed from the ledger for that
    location only. Alerts cleared before a batch's first day are final and are not read.
    """

    def __init__(self, warehouse: Warehouse, table: str = "live.air_alerts"):
        super().__init__(warehouse.dated_table(table, "cleared_at"))
        self.table.create(
            columns(
                location_id=INTEGER,
                raised_poll_id=INTEGER,
                raised_at=TIMESTAMP_NTZ,
                cleared_at=TIMESTAMP_NTZ,
                polls=INTEGER,
                worst_index=INTEGER,
            )
        )

    def extract(self, polls: DataFrame) -> DataFrame:
        polls_with_index = filter_usable(check_polls(polls)).filter(
            col("us_epa_index").isNotNull()
        )
        return polls_with_index.select(
            "poll_id", "polled_at", "location_id", "us_epa_index"
        )

    def update(self, new_polls: DataFrame, first_day: date, batch_id: str) -> None:
        days = [None, *self.table.days(since=first_day)]
        recent_alerts = self.table.read(days)
        locations = checkpoint(
            _summarize_new_polls(new_polls, self._polls_since(first_day), recent_alerts)
        )
        late_locations = locations.filter("is_late")
        alerts = join_lookup(recent_alerts, locations, ["location_id"], "left")
        is_open = col("cleared_at").isNull()

        # Represent each open alert as the poll that raised it, weighted by the alert's poll count.
        seed_polls = alerts.filter(is_open & ~col("is_late")).selectExpr(
            "raised_poll_id AS poll_id",
            "raised_at AS polled_at",
            "location_id",
            "worst_index AS us_epa_index",
            "polls",
        )
        polls = new_polls
        if replay_from := late_locations.agg(
            F.min("start.polled_at").cast("date")
        ).first()[0]:
            ledger_polls = join_lookup(
                self._polls_since(replay_from), late_locations, ["location_id"]
            )
            replayed = ledger_polls.filter(_poll_sort_key() >= col("start")).select(
                *new_polls.columns
            )
            polls = join_lookup(
                new_polls, late_locations, ["location_id"], "anti"
            ).unionByName(replayed)
        updated = find_alerts(seed_polls.unionByName(polls.withColumn("polls", lit(1))))
        unchanged = alerts.filter(col("is_late").isNull() | ~(is_open | col("is_late")))
        self.table.replace_days(
            unchanged.select(*recent_alerts.columns).unionByName(updated),
            days,
            batch_id,
        )

    def _polls_since(self, day: date) -> DataFrame:
        return self.ledger.read(self.ledger.days(since=day))


def find_alerts(polls: DataFrame) -> DataFrame:
    """Detect alerts per location, weighting each row by its ``polls`` count.

    An index between the raise and clear thresholds leaves the alert state unchanged.
    """
    epa_index = col("us_epa_index")
    runs = find_runs(
        polls,
        ["location_id"],
        at=_poll_sort_key(),
        block=floor_to_multiple(to_seconds(col("polled_at")), HOUR),
        state=when(epa_index >= RAISE_AT_INDEX, True).when(
            epa_index <= CLEAR_AT_INDEX, False
        ),
        totals={"polls": (F.sum, col("polls")), "worst_index": (F.max, epa_index)},
    )
    return runs.filter("state").selectExpr(
        "location_id",
        "first.poll_id AS raised_poll_id",
        "first.polled_at AS raised_at",
        "next.polled_at AS cleared_at",
        "polls",
        "worst_index",
    )


def _summarize_new_polls(
    new_polls: DataFrame, recent_polls: DataFrame, recent_alerts: DataFrame
) -> DataFrame:
    """Return an ``is_late`` flag and a replay ``start`` position for each location with new polls."""
    poll_key = ("location_id", "polled_at", "poll_id")
    tagged_polls = (
        new_polls.selectExpr(*poll_key, "true AS is_new", "true AS may_start")
        .union(recent_polls.selectExpr(*poll_key, "false", "false"))
        .union(
            recent_alerts.selectExpr(
                "location_id", "raised_at", "raised_poll_id", "false", "true"
            )
        )
    )
    flags = (bool_or(name).alias(name) for name in ("is_new", "may_start"))
    earliest_new = F.min(when(col("is_new"), _poll_sort_key()))
    latest_existing = F.max(when(~col("is_new"), _poll_sort_key()))
    return (
        tagged_polls.groupBy(*poll_key)
        .agg(*flags)
        .groupBy("location_id")
        .agg(
            when(
                bool_or("is_new"), (earliest_new < latest_existing).eqNullSafe(True)
            ).alias("is_late"),
            F.min(when(col("may_start"), _poll_sort_key())).alias("start"),
        )
        .filter(col("is_late").isNotNull())
    )


def _poll_sort_key() -> Column:
    """Return the sort key that orders polls within a location."""
    return struct("polled_at", "poll_id")
