"""Queries that run API requests against recorded responses."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import fetch
from skyledger.plans.half_hourly import run_half_hourly_job
from skyledger.plans.history_load import days_before
from skyledger.plans.snapshot_load import SNAPSHOT_TABLE
from skyledger.queries.dates import FIRST_RUN
from skyledger.sources.dataset import read_table
from skyledger.streaming.replay import split_by_arrival
from skyledger.warehouse import Warehouse, checkpoint

_OUTCOME_COLUMNS = ("attempts", "ok", "http_status", "md5(body) AS body_md5")


def trailing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one backfill request per active search for each of the previous seven days."""
    return _backfill_requests(spark, data_dir).select("location_id", "parameters.*")


def fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch a week of history with one retry and return the outcome of each request."""
    service = fetch.build_recorded_history_service(
        read_table(spark, data_dir, "history_responses")
    )
    landing = fetch.history_landing(Warehouse.scratch(spark))
    fetch.land_history(_backfill_requests(spark, data_dir), service, landing)
    return landing.outcomes().selectExpr(
        "location_id", "string(dt) AS dt", "q", *_OUTCOME_COLUMNS
    )


def fetch_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll at every recorded tick with one retry and return the outcome of each request."""
    deliveries = read_table(spark, data_dir, "current_responses")
    ticks = fetch.ticks_from_column(deliveries, "polled_at")
    requests = fetch.build_poll_requests(
        read_table(spark, data_dir, "watch_list"), ticks
    )
    landing = fetch.poll_landing(Warehouse.scratch(spark))
    fetch.land_polls(requests, fetch.build_recorded_poll_service(deliveries), landing)
    return landing.outcomes().selectExpr(
        "location_id", "tick", "q", "aqi", *_OUTCOME_COLUMNS
    )


def watch_list_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hourly job over all recorded ticks and return the snapshot table.

    Ids are sequential by tick and search, regardless of how ticks are batched across runs.
    """
    deliveries = read_table(spark, data_dir, "current_responses")
    watch_list = read_table(spark, data_dir, "watch_list")
    service = fetch.build_recorded_poll_service(deliveries)
    target = Warehouse.scratch(spark).table(SNAPSHOT_TABLE)
    for ticks in split_by_arrival(
        checkpoint(fetch.ticks_from_column(deliveries, "polled_at")), "tick", 2
    ):
        run_half_hourly_job(watch_list, service, target, ticks)
    return target.read()


def _backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch.build_history_requests(
        read_table(spark, data_dir, "watch_list"), days_before(FIRST_RUN)
    )
