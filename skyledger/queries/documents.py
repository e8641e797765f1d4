"""Queries that parse and flatten the API's JSON responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.functions.times import (
    epoch_to_local_timestamp,
    resolve_timezone,
    parse_local_timestamp,
)
from skyledger.operators.normalize import RecordLayout
from skyledger.plans.generic_load import check_history_records
from skyledger.plans.snapshot_load import WEATHER_TABLE, load_weather
from skyledger.schemas import CONDITIONS, EXTENDED_HOURS
from skyledger.sources.dataset import read_table
from skyledger.sources.documents import filter_usable
from skyledger.sources.history import check_history, explode_hours
from skyledger.sources.polls import TIME_COLUMNS, check_snapshots, deduplicate_polls
from skyledger.warehouse import Warehouse, checkpoint


def parse_json_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved location and hour count of each valid history response."""
    documents = filter_usable(
        check_history(read_table(spark, data_dir, "history_responses"))
    )
    return documents.selectExpr(
        "response_id", "location.*", "bigint(size(hours)) AS hour_count"
    )


def unnest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid history responses into hourly rows with the raw table's declared schema."""
    return explode_hours(
        check_history(read_table(spark, data_dir, "history_responses"))
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid history responses into hourly rows with a column for every observed key."""
    validated = check_history_records(read_table(spark, data_dir, "history_responses"))
    documents = checkpoint(filter_usable(validated).drop("body"))
    layout = RecordLayout(documents, parent="location")
    return layout.flatten(documents, layout.columns(EXTENDED_HOURS), declared="hours")


def flatten_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten polls that pass snapshot validation, including air quality and local timestamps."""
    polls = deduplicate_polls(read_table(spark, data_dir, "current_responses"))
    return filter_usable(check_snapshots(polls)).selectExpr(
        "poll_id", *CONDITIONS.names
    )


def flatten_current_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid polls with both timestamps in UTC, omitting the air quality columns.

    Timestamps are derived from the epochs, so polls with unparseable time strings are kept.
    """
    target = Warehouse.scratch(spark).table(WEATHER_TABLE)
    load_weather(read_table(spark, data_dir, "current_responses"), target)
    return target.read()


def parse_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's observation time and API response time into local timestamps."""
    raw = read_table(spark, data_dir, "weather_daily")
    return raw.select(
        "name",
        "time",
        parse_local_timestamp("time").alias("time_recorded"),
        "localtime",
        parse_local_timestamp("localtime").alias("answered_at"),
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each snapshot's two epochs to timestamps in UTC and in the local time zone."""
    timezones = {"utc": lit("UTC"), "local": resolve_timezone(spark, "tz_id")}
    timestamps = (
        epoch_to_local_timestamp(col(f"{time_col}_epoch"), tz).alias(
            f"{time_col}_{suffix}"
        )
        for time_col in TIME_COLUMNS
        for suffix, tz in timezones.items()
    )
    return read_table(spark, data_dir, "weather_data").select("id", *timestamps)
