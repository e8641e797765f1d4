"""Fetch weather data for the watch list and write the responses to landing tables."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, struct, unix_timestamp, when
from pyspark.sql.types import StructType

from skyledger.functions.sql_text import sql_list
from skyledger.functions.times import TICK, floor_to_multiple, from_seconds, to_seconds
from skyledger.operators.joins import join_lookup
from skyledger.operators.numbering import number_rows
from skyledger.schemas import HISTORY_RESPONSES, POLLS
from skyledger.sources.polls import deduplicate_polls
from skyledger.sources.service import RecordedService, Service
from skyledger.warehouse import DatedTable, Warehouse, checkpoint, writing_together

MAX_CONCURRENT = 16
# Live responses are written in batches of this size, which limits how many a crash can lose.
REQUESTS_PER_SLICE = 250_000


@dataclass(frozen=True)
class LandingTables:
    """The landing tables for a feed's successful responses and failed requests."""

    responses: DatedTable
    failures: DatedTable
    columns: StructType

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the responses for ``days`` (default: all) with the columns the load jobs expect."""
        return self.responses.read(days).selectExpr(*self.columns.names)

    def outcomes(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the requests made so far, with an ``ok`` flag and the response body, if any."""
        succeeded = self.responses.read(days)
        failed = self.failures.read(days)
        return succeeded.unionByName(failed, allowMissingColumns=True).withColumn(
            "ok", _is_successful()
        )


def history_landing(warehouse: Warehouse) -> LandingTables:
    """Return the history landing tables, partitioned by requested date."""
    return LandingTables(
        warehouse.dated_table("landing.history_responses", "dt"),
        warehouse.dated_table("landing.history_failures", "dt"),
        HISTORY_RESPONSES,
    )


def poll_landing(warehouse: Warehouse) -> LandingTables:
    """Return the poll landing tables, partitioned by the UTC date of the tick."""
    return LandingTables(
        warehouse.dated_table("landing.current_responses", "tick"),
        warehouse.dated_table("landing.current_failures", "tick"),
        POLLS,
    )


def floor_to_tick(timestamp: Column) -> Column:
    """Round a timestamp down to the half hour."""
    return from_seconds(floor_to_multiple(to_seconds(timestamp), TICK))


def build_history_requests(watch_list: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one request per active watch list entry and day."""
    active = watch_list.filter("active")
    requests = active.select(
        "location_id", "q", _explode_literals(days, "date").alias("dt")
    )
    parameters = struct("q", col("dt").cast("string").alias("dt"))
    return requests.withColumns(
        {"endpoint": lit("history.json"), "parameters": parameters}
    )


def ticks_from_timestamps(
    spark: SparkSession, moments: Sequence[datetime]
) -> DataFrame:
    """Return the distinct ``tick`` values for a small list of naive UTC timestamps."""
    timestamps = spark.range(0, 1, 1, 1).select(
        _explode_literals(moments, "timestamp_ntz").alias("clock")
    )
    return ticks_from_column(timestamps, "clock")


def ticks_from_column(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the distinct ``tick`` values for a timestamp column."""
    return rows.select(floor_to_tick(col(timestamp_col)).alias("tick")).distinct()


def build_poll_requests(watch_list: DataFrame, ticks: DataFrame) -> DataFrame:
    """Build one request per polled watch list entry and tick, with air quality where enabled.

    Each entry is exploded by day in the task that reads it and then joined to that day's ticks,
    so the watch list is never broadcast. Null ticks are skipped.
    """
    dated_ticks = checkpoint(
        ticks.select("tick", col("tick").cast("date").alias("day")).dropna()
    )
    day = _explode_literals(
        [row.day for row in dated_ticks.select("day").distinct().collect()], "date"
    ).alias("day")
    aqi = when(col("aqi"), "yes").otherwise("no").alias("aqi")
    queries = watch_list.filter("polled").select("location_id", "q", aqi, day)
    requests = join_lookup(queries, dated_ticks, ["day"]).drop("day")
    parameters = struct("q", "aqi")
    return requests.withColumns(
        {"endpoint": lit("current.json"), "parameters": parameters}
    )


def land_history(
    requests: DataFrame,
    service: Service,
    landing: LandingTables,
    max_concurrent: int = MAX_CONCURRENT,
) -> None:
    """Send requests from :func:`build_history_requests` and land successful responses by date."""
    last_id = landing.responses.last_serial("response_id")
    renames = {"request_id": "response_id", "answered_at": "fetched_at"}
    for batch in _batch_requests(requests, ["dt", "location_id"], last_id, service):
        responses = _fetch_with_retry(batch, service, max_concurrent)
        _land(responses.withColumnsRenamed(renames), landing, "response_id")


def land_polls(
    requests: DataFrame,
    service: Service,
    landing: LandingTables,
    max_concurrent: int = MAX_CONCURRENT,
) -> None:
    """Send requests from :func:`build_poll_requests` and land successful responses."""
    last_id = landing.responses.last_serial("poll_id")
    renames = {"request_id": "poll_id", "answered_at": "polled_at"}
    for batch in _batch_requests(requests, ["tick", "location_id"], last_id, service):
        responses = _fetch_with_retry(
            batch, service, max_concurrent
        ).withColumnsRenamed(renames)
        _land(
            responses.withColumn("landed_at", from_seconds(unix_timestamp())),
            landing,
            "poll_id",
        )


def build_recorded_history_service(responses: DataFrame) -> RecordedService:
    """Build a service that replays archived history responses."""
    renames = {"fetched_at": "answered_at", "response_id": "recording_id"}
    return RecordedService(responses.withColumnsRenamed(renames), ["location_id", "dt"])


def build_recorded_poll_service(deliveries: DataFrame) -> RecordedService:
    """Build a service that replays the archived polls for each half-hour tick.

    Deliveries are deduplicated once, and the result is reused across all attempts and runs.
    """
    polls = checkpoint(deduplicate_polls(deliveries)).withColumn(
        "tick", floor_to_tick(col("polled_at"))
    )
    renames = {"polled_at": "answered_at", "poll_id": "recording_id"}
    return RecordedService(polls.withColumnsRenamed(renames), ["location_id", "tick"])


def _explode_literals(moments: Sequence[date], sql_type: str) -> Column:
    literals = sql_list(value.isoformat() for value in moments)
    return explode(expr(f"CAST(array({literals}) AS array<{sql_type}>)"))


def _is_successful() -> Column:
    return col("http_status").eqNullSafe(200)


def _batch_requests(
    requests: DataFrame, order_by: list[str], last_id: int, service: Service
) -> Iterator[DataFrame]:
    """Assign sequential IDs after ``last_id`` and yield the requests in one or more batches.

    A replay uses a single batch: a crash cannot lose archived responses, and each additional
    batch would rescan the archive.
    """
    numbered = number_rows(requests, order_by, "request_id", after=last_id)
    if not service.is_live:
        yield numbered
        return
    for offset in range(
        last_id, last_id + max(numbered.count(), 1), REQUESTS_PER_SLICE
    ):
        yield numbered.filter(
            col("request_id").between(offset + 1, offset + REQUESTS_PER_SLICE)
        )


def _fetch_with_retry(
    requests: DataFrame, service: Service, max_concurrent: int
) -> DataFrame:
    """Return each request with its final response and ``attempts`` count, retrying failures once.

    Each attempt's responses are checkpointed so that downstream actions never resend a request.
    """

    def send_requests(pending: DataFrame, attempt: int) -> DataFrame:
        responses = service.answer(
            pending.select(*requests.columns), attempt, max_concurrent
        )
        return checkpoint(responses.withColumn("attempts", lit(attempt).cast("bigint")))

    first_attempt = send_requests(requests, 1)
    retries = send_requests(first_attempt.filter(~_is_successful()), 2)
    return (
        first_attempt.filter(_is_successful())
        .unionByName(retries)
        .drop("endpoint", "parameters")
    )


def _land(answers: DataFrame, landing: LandingTables, serial: str) -> None:
    with writing_together():
        landing.failures.append(
            answers.filter(~_is_successful()).drop(serial, "landed_at", "body")
        )
        landing.responses.append(answers.filter(_is_successful()))
