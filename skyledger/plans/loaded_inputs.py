"""Track the responses or polls loaded into a table so that reruns are idempotent.

Inputs are logged with their batch ID before the batch commits, and count as loaded only once the
table contains that batch. A crash between the two steps causes neither data loss nor duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.plans.targets import Target
from skyledger.warehouse.tables import Days


class LoadedInputs:
    """Load log for ``target``, keyed by ``key`` and partitioned by the date of column ``day``."""

    def __init__(self, target: Target, key: str = "response_id", day: str = "dt"):
        self._target = target
        self._columns = [key, day]
        self.table = target.warehouse.dated_table(
            f"loaded.{target.name.replace('.', '_')}", day
        )

    def remaining(self, inputs: DataFrame, days: Days | None = None) -> DataFrame:
        """Return the inputs not yet loaded, reading only the log partitions for their ``days``."""
        if not self.table.exists():
            return inputs
        log_entries = self.table.read(
            self.table.days_of(inputs) if days is None else days
        )
        # Collects one batch ID per run that covered these days.
        batch_ids = [
            row.load for row in log_entries.select("load").distinct().collect()
        ]
        if committed_ids := list(filter(self._target.has_batch, batch_ids)):
            loaded = log_entries.filter(col("load").isin(committed_ids)).hint("merge")
            return inputs.join(loaded, self._columns, "left_anti").select(
                *inputs.columns
            )
        return inputs

    def record(self, inputs: DataFrame, batch_id: str) -> None:
        """Log the inputs whose rows are about to be appended under ``batch_id``."""
        self.table.append(
            inputs.select(*self._columns, lit(batch_id).alias("load")), batch_id
        )

    def forget(self) -> None:
        """Clear the log, for when the target is rebuilt from other data."""
        if self.table.exists():
            self.table.replace(self.table.read(days=[]))
