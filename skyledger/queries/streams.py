"""Streaming jobs, each replaying recorded data in several batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import read_table
from skyledger.streaming.air import AirAlertFeed, CountryDustFeed
from skyledger.streaming.conditions import (
    DistinctReadingsFeed,
    LatestConditionsFeed,
    SnapshotFeed,
)
from skyledger.streaming.feed import Feed
from skyledger.streaming.history import HistoryStarFeed
from skyledger.streaming.replay import replay
from skyledger.streaming.sessions import PollSessionFeed
from skyledger.warehouse import Warehouse


def current_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each accepted poll into the snapshot table exactly once.

    Late-arriving polls are never dropped, and ids increase across batches.
    """
    return _replay_polls(SnapshotFeed(Warehouse.scratch(spark)), data_dir)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in the polled feed.

    Polls often repeat a stale reading, and several searches may poll the same place.
    """
    return _replay_polls(DistinctReadingsFeed(Warehouse.scratch(spark)), data_dir)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest conditions for each place.

    A live weather map reads this instead of scanning the snapshot table.
    """
    return _replay_polls(LatestConditionsFeed(Warehouse.scratch(spark)), data_dir)


def stream_country_air_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fine particulate matter per country over sliding three-hour windows.

    A late-arriving poll updates the three windows that contain it.
    """
    return _replay_polls(CountryDustFeed(Warehouse.scratch(spark)), data_dir)


def stream_air_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and cleared air quality alerts.

    An alert opens at an index of 4 and clears only at 2. This hysteresis prevents flapping.
    """
    return _replay_polls(AirAlertFeed(Warehouse.scratch(spark)), data_dir)


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each search's polls into sessions of uninterrupted polling.

    A gap of over 45 minutes (one missed tick) starts a new session.
    """
    feed = PollSessionFeed(
        Warehouse.scratch(spark), read_table(spark, data_dir, "watch_list")
    )
    return _replay_polls(feed, data_dir)


def stream_history_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per district and hour, from its latest history response.

    Unlike the daily star schema load, this updates as responses land and has no duplicates.
    """
    responses = read_table(spark, data_dir, "history_responses")
    return replay(HistoryStarFeed(Warehouse.scratch(spark)), responses, "fetched_at")


def _replay_polls(feed: Feed, data_dir: str) -> DataFrame:
    deliveries = read_table(feed.warehouse.spark, data_dir, "current_responses")
    return replay(feed, deliveries, "landed_at")
