"""A resumable backfill that loads each location and day exactly once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from skyledger.operators.ranking import first_per_key
from skyledger.schemas import DATE, INTEGER, RAW_HOURS, TEXT, columns, concat_schemas
from skyledger.sources.documents import OK
from skyledger.sources.history import check_history, explode_hours
from skyledger.warehouse import Warehouse, cached, writing_together

BACKFILL_TABLE = "raw.weather_backfill"
DAYS_PER_STEP = 31

_REQUEST_KEY = ["location_id", "dt"]
_REQUEST_COLUMNS = columns(location_id=INTEGER, dt=DATE, response_id=INTEGER)


class Backfill:
    """Loads the latest valid response for each request, in batches of a few weeks.

    Days are written first and then marked as finished. Writes are idempotent because they overwrite
    the day, so a restart between the two steps creates no duplicates.
    """

    def __init__(
        self, responses: DataFrame, warehouse: Warehouse, table: str = BACKFILL_TABLE
    ):
        self.responses = responses
        self.hours = warehouse.dated_table(table, "dt")
        self.requests = warehouse.dated_table(f"{table}_requests", "dt")
        self.finished = warehouse.table(f"{table}_finished_days")
        self.hours.create(concat_schemas(_REQUEST_COLUMNS, RAW_HOURS))
        self.requests.create(concat_schemas(_REQUEST_COLUMNS, columns(verdict=TEXT)))
        self.finished.create(columns(dt=DATE))

    def run(self, days_per_step: int = DAYS_PER_STEP) -> None:
        """Load all pending days in batches of ``days_per_step``."""
        pending = self.pending_days()
        for start in range(0, len(pending), days_per_step):
            batch = pending[start : start + days_per_step]
            self.write_days(batch)
            self.mark_finished(batch)

    def pending_days(self) -> list[date]:
        """Return the days that have responses and are not marked as finished, oldest first."""
        response_days_df = self.responses.select("dt").distinct()
        return sorted(
            row.dt
            for row in response_days_df.join(
                self.finished.read(), "dt", "anti"
            ).collect()
        )

    def write_days(self, days: Sequence[date]) -> None:
        """Overwrite the hourly rows for ``days`` and record the response loaded for each request."""
        validated_df = check_history(self.responses.filter(col("dt").isin(days))).drop(
            "body"
        )
        order_by = [col("verdict") != OK, desc("fetched_at"), desc("response_id")]
        with cached(
            first_per_key(validated_df, _REQUEST_KEY, order_by)
        ) as selected_df, writing_together():
            loaded_response_id = when(col("verdict") == OK, col("response_id")).alias(
                "response_id"
            )
            self.requests.replace_days(
                selected_df.select(*_REQUEST_KEY, loaded_response_id, "verdict"), days
            )
            self.hours.replace_days(
                explode_hours(selected_df, *_REQUEST_COLUMNS.names), days
            )

    def mark_finished(self, days: Sequence[date]) -> None:
        """Mark days as finished so that later runs skip them, even if more responses arrive."""
        spark = self.responses.sparkSession
        self.finished.append(
            spark.range(0, 1, 1, 1).select(explode(lit(days)).alias("dt"))
        )

    def unanswered_requests(self) -> DataFrame:
        """Return the requests without a valid response, with their latest response's ``verdict``."""
        return self.requests.read().filter(col("verdict") != OK).drop("response_id")

    def summary(self) -> DataFrame:
        """Return each request's response count, loaded response ID and stored row metrics."""
        response_counts_df = self.responses.groupBy(_REQUEST_KEY).agg(
            count("*").alias("responses")
        )
        loaded_df = self.requests.read().drop("verdict")
        metrics = [count("*").alias("stored_rows"), F.max("temp_c").alias("max_temp_c")]
        metrics_df = self.hours.read().groupBy(_REQUEST_KEY).agg(*metrics)
        requests_df = response_counts_df.join(loaded_df, _REQUEST_KEY, "left")
        return requests_df.join(metrics_df, _REQUEST_KEY, "left").fillna(
            0, "stored_rows"
        )
