"""The load target interface, implemented by warehouse and relational database tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.sources.database import Database
from skyledger.warehouse import Warehouse
from skyledger.warehouse.commits import StagedWrite, submit


class Target(Protocol):
    """The subset of the :class:`skyledger.warehouse.Table` interface that load jobs use."""

    name: str
    warehouse: Warehouse

    def exists(self) -> bool: ...

    def has_batch(self, batch_id: str) -> bool: ...

    def last_serial(self, column: str) -> int: ...

    def create(self, schema: StructType) -> None: ...

    def append(self, df: DataFrame, batch_id: str | None = None) -> None: ...

    def replace(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class DatabaseTarget:
    """A load target backed by a database table. Quarantined data stays in ``warehouse``."""

    database: Database
    table: str
    warehouse: Warehouse

    @property
    def name(self) -> str:
        return f"database.{self.table}"

    def exists(self) -> bool:
        return self.database.has_table(self.table)

    def has_batch(self, batch_id: str) -> bool:
        return self.database.has_batch(self.table, batch_id)

    def last_serial(self, column: str) -> int:
        return self.database.greatest(self.table, column) if self.exists() else 0

    def create(self, schema: StructType) -> None:
        self.database.create(schema, self.table)

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        self._when_shown(self.database.append, df, self.table, batch_id)

    def replace(self, df: DataFrame) -> None:
        self._when_shown(self.database.replace, df, self.table)

    def _when_shown(self, write_fn, *args) -> None:
        """Write at commit time, in order with the renames, as the database does its own staging."""
        submit(
            StagedWrite(
                self.warehouse.spark, stage=lambda: None, show=lambda: write_fn(*args)
            )
        )
