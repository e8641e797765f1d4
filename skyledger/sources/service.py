"""Weather service clients: one calls the live HTTP API, the other replays recorded responses."""

import base64
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from http.client import HTTPException
from typing import ClassVar, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, row_number

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = "answered_at timestamp_ntz, http_status bigint, body string"
_RESPONSE_ARROW_TYPES = {
    "answered_at": pa.timestamp("us"),
    "http_status": pa.int64(),
    "body": pa.string(),
}
_REQUESTS_PER_BATCH = 500


class Service(Protocol):
    """Interface for fetching responses to rows with ``request_id``, ``endpoint`` and ``parameters``."""

    is_live: ClassVar[bool]

    def answer(
        self, requests: DataFrame, attempt: int, max_concurrent: int
    ) -> DataFrame:
        """Add ``answered_at``, ``http_status`` and ``body``. The last two are null without a response."""


@dataclass(frozen=True)
class HttpService:
    """Calls the live service from the executors. The API key is only used in request URLs."""

    is_live: ClassVar[bool] = True

    base_url: str
    key: str = field(repr=False)
    timeout_seconds: float = 30
    retry_pause_seconds: float = 60
    open_url: Callable = urlopen

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("http://", "https://")):
            raise ValueError(
                "the service's address must start with http:// or https://"
            )

    def answer(
        self, requests: DataFrame, attempt: int, max_concurrent: int
    ) -> DataFrame:
        if attempt > 1 and not requests.isEmpty():
            time.sleep(self.retry_pause_seconds)
        num_tasks = min(
            max_concurrent, requests.sparkSession.sparkContext.defaultParallelism
        )
        threads_per_task = max_concurrent // num_tasks

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(threads_per_task) as pool:
                for batch in batches:
                    for offset in range(0, len(batch), _REQUESTS_PER_BATCH):
                        yield self._answered(
                            batch.slice(offset, _REQUESTS_PER_BATCH), pool
                        )

        output_schema = f"{requests.schema.toNullable().toDDL()}, {_RESPONSE_SCHEMA}"
        return requests.repartition(num_tasks, "request_id").mapInArrow(
            fetch_partition, output_schema
        )

    def _answered(
        self, batch: pa.RecordBatch, pool: ThreadPoolExecutor
    ) -> pa.RecordBatch:
        responses = pool.map(
            self._call, batch["endpoint"].to_pylist(), batch["parameters"].to_pylist()
        )
        for (name, dtype), values in zip(
            _RESPONSE_ARROW_TYPES.items(), zip(*responses)
        ):
            batch = batch.append_column(name, pa.array(values, dtype))
        return batch

    def _call(self, endpoint: str, parameters: dict[str, str]) -> tuple:
        url = f"{self.base_url.rstrip('/')}/{endpoint}?{urlencode({'key': self.key, **parameters})}"
        # Keep only the status on failure: error messages and pages may echo the URL and its API key.
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                status, body = response.status, _decode_body(response.read())
        except HTTPError as error:
            status, body = error.code, None
        except (OSError, HTTPException):
            status, body = None, None
        return datetime.now(UTC).replace(tzinfo=None), status, body


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses, to dry-run or audit a fetch without calling the service.

    A request's n-th attempt gets the n-th recording matching its ``keys``, ordered by ``answered_at``
    and then ``recording_id``. Once its recordings are exhausted, it gets no response.
    """

    is_live: ClassVar[bool] = False

    recordings: DataFrame
    keys: Sequence[str]

    def answer(
        self, requests: DataFrame, attempt: int, max_concurrent: int
    ) -> DataFrame:
        responses = (
            self._within_range_of(requests)._in_turn().filter(col("turn") == attempt)
        )
        responses = responses.select(*self.keys, "answered_at", "http_status", "body")
        # Force a sort-merge join: bodies compress so well that Spark would underestimate their size
        # and broadcast them.
        return requests.join(responses.hint("merge"), list(self.keys), "left")

    def after(self, failures: DataFrame) -> "RecordedService":
        """Return a copy for a later run, excluding the recordings consumed by failed ``attempts``."""
        attempt_counts = failures.groupBy(*self.keys).agg(
            F.sum("attempts").alias("used")
        )
        joined = self._in_turn().join(
            attempt_counts.hint("merge"), list(self.keys), "left"
        )
        unused = joined.filter(col("turn") > coalesce("used", lit(0))).drop(
            "turn", "used"
        )
        return replace(self, recordings=unused)

    def _within_range_of(self, requests: DataFrame) -> "RecordedService":
        """Return a copy that excludes recordings outside the requests' key ranges, e.g. other days."""
        # Collect the bounds as strings to avoid time zone conversion of timestamps in Python.
        range_exprs = (
            array(F.min(key), F.max(key)).cast("array<string>") for key in self.keys
        )
        recordings = self.recordings
        for key, bounds in zip(self.keys, requests.agg(*range_exprs).first()):
            lower, upper = (
                lit(bound).cast(requests.schema[key].dataType) for bound in bounds
            )
            recordings = recordings.filter(col(key).between(lower, upper))
        return replace(self, recordings=recordings)

    def _in_turn(self) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy("answered_at", "recording_id")
        return self.recordings.withColumn("turn", row_number().over(window))


def _decode_body(body: bytes) -> str:
    """Decode a body as UTF-8, or preserve it as a data URL that loads will quarantine as malformed."""
    try:
        return body.decode()
    except UnicodeDecodeError:
        return f"data:application/octet-stream;base64,{base64.b64encode(body).decode()}"
