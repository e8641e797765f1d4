"""Base classes for streaming jobs: the file source, checkpointing and idempotent micro-batches.

Responses can arrive days late and must still be processed, so no watermark could ever evict state.
The jobs therefore do not use Spark's state store. Each batch is merged into tables partitioned by
day, listing and reading only the affected partitions. A running job deletes the partition versions
that it wrote itself as soon as it has replaced them.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.operators.joins import exclude_existing_keys
from skyledger.schemas import POLLS
from skyledger.sources.polls import deduplicate_polls
from skyledger.warehouse import DatedTable, Table


class Feed(ABC):
    """A streaming job that reads Parquet files from a landing directory and maintains ``table``."""

    landed_columns: StructType = POLLS

    def __init__(self, table: Table):
        self.table = table
        self.warehouse = table.warehouse

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def read(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(
        self, landing_path: str, every: str = "30 minutes", **source_options
    ) -> StreamingQuery:
        """Start the query from its checkpoint, triggering one micro-batch per interval."""
        return (
            self._writer(landing_path, source_options)
            .trigger(processingTime=every)
            .start()
        )

    def catch_up(self, landing_path: str, **source_options) -> None:
        """Process all files that have arrived since the last checkpoint, then stop.

        ``source_options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
        """
        self._writer(landing_path, source_options).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _writer(self, landing_path: str, source_options: dict) -> DataStreamWriter:
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers reset if the checkpoint is lost, but the query ID then changes too.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_id = f"{query_id}-{batch_number}"
            if not self.table.has_batch(batch_id):
                self.process(batch_df, batch_id)
                self.table.shed()

        reader = spark.readStream.schema(self.landed_columns)
        stream = reader.options(recursiveFileLookup=True, **source_options).parquet(
            landing_path
        )
        checkpoint_path = self.warehouse.folder("_progress", self.table.name)
        return stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )


class LedgerFeed(Feed):
    """A streaming job that processes each poll exactly once, even if redelivered in another batch.

    Processed polls are tracked in a ledger table. Each batch appends its new polls to the ledger and
    then updates the target table from those rows, so a crash between the two steps loses no data.
    """

    table: DatedTable

    def __init__(self, table: DatedTable):
        super().__init__(table)
        self.ledger = self.warehouse.dated_table(f"{table.name}_polls", "polled_at")

    @abstractmethod
    def extract(self, polls: DataFrame) -> DataFrame:
        """Select the polls and columns that the job needs, including ``poll_id`` and ``polled_at``."""

    @abstractmethod
    def update(self, new_polls: DataFrame, first_day: date, batch_id: str) -> None:
        """Merge extracted polls, none before ``first_day``, in a single write tagged with ``batch_id``."""

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        days = self.ledger.days_of(batch_df)
        if not days:
            return
        polls = deduplicate_polls(batch_df)
        if self.ledger.exists():
            polls = exclude_existing_keys(polls, self.ledger.read(days), ["poll_id"])
        self.ledger.append(self.extract(polls), batch_id)
        self.update(self.ledger.read(days, batch_id), min(days), batch_id)
