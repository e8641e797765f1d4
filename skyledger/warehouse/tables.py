"""Partitioned Parquet tables with atomic writes::

    <root>/<schema>/<table>/version-00000002/[day=2024-04-15/]batch=<name>/*.parquet

The latest version contains only the table's current rows, so any reader of partitioned Parquet can
query it and prune partitions. Spark writes to a hidden staging directory; renames then move new
batches in and replaced batches out. Write cost is independent of the number of earlier writes, and
a new session can discover every table without a metastore. Concurrent writes to the same table are
not supported.
"""

from __future__ import annotations

import functools
import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection
from datetime import date
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from skyledger.operators.columns import enforce_max_lengths
from skyledger.warehouse.catalog import NULL_PARTITION, Catalog
from skyledger.warehouse.commits import (
    Move,
    StagedWrite,
    finish_moves,
    move_all,
    submit,
)
from skyledger.warehouse.folders import FileSystem
from skyledger.warehouse.scratch import scratch_folder

_log = logging.getLogger(__name__)

Days = Collection[date | None]

_METADATA_FILE = "_table.json"
_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


class Warehouse:
    """A directory of tables named ``schema.table``."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.catalog = Catalog(spark, self.files.root, catalog_prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the checkpoint directory, with a unique catalog prefix."""
        return cls(spark, scratch_folder(spark), f"run_{uuid.uuid4().hex[:12]}_")

    def folder(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.files.root, *parts])

    def table(self, name: str) -> Table:
        """Return a table with its stored partitioning. New tables are not partitioned by day."""
        table = Table(self, name)
        day = table.stored_day if table.exists() else None
        return DatedTable(self, name, day) if day else table

    def dated_table(self, name: str, day: str) -> DatedTable:
        """Return a new or existing table partitioned by the date of the SQL expression ``day``."""
        table = DatedTable(self, name, day)
        if table.exists() and table.stored_day != day:
            raise ValueError(
                f"table {name} is not filed by this day; it must be refiled first"
            )
        return table

    def refile(self, name: str, day: str) -> DatedTable:
        """Rewrite the entire table, partitioned by ``day``."""
        table = DatedTable(self, name, day)
        table.replace(self.table(name).read())
        return table


class Table:
    """A table that supports appends and full overwrites."""

    day: str | None = None
    # Glob pattern for the batch directories within a version or a staged write.
    _BATCHES = "batch=*"

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self._files = warehouse.files
        self._root = warehouse.folder(*name.split("."))
        self._read_text = functools.lru_cache(maxsize=1)(self._files.read_text)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self._versions())

    @property
    def location(self) -> str:
        """The directory of the latest version."""
        versions = self._versions()
        if not versions:
            raise LookupError(f"table {self.name} does not exist")
        return self._path(versions[-1])

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._description()["columns"])

    @property
    def stored_day(self) -> str | None:
        """The partition expression recorded in the table metadata, if any."""
        return self._description()["day"]

    def read(self) -> DataFrame:
        """Read a snapshot of the table, unaffected by later appends and new versions."""
        return self._scan([self.location])

    def has_batch(self, batch: str) -> bool:
        """Return whether this batch was ever committed, even if its files were later replaced."""
        return self.exists() and self._files.exists(self._path(f"_batches/{batch}"))

    def last_serial(self, column: str) -> int:
        """Return the high-water mark of an integer column in this version, or 0 if it has none.

        Only the first call scans the table. After that, every write keeps the mark up to date.
        """
        if not self.exists():
            return 0
        marker_dir = f"{self.location}/_serials/{column}"
        for marker in self._files.glob(f"{marker_dir}/*"):
            return int(basename(marker))
        max_value = self.read().agg(F.max(column)).first()[0]
        if max_value is not None:
            self._files.make_folder(f"{marker_dir}/{max_value}")
        return max_value or 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            staging_dir = _staging_folder()
            self._commit([self._as_version(staging_dir, schema)], basename(staging_dir))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new version, replacing the table's data and schema."""
        self._write_version(df, uuid.uuid4().hex)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows, matching columns by name and creating the table if it does not exist.

        Missing columns are filled with null. Unknown columns and strings over a declared length
        raise an error. Appending with an already committed ``batch`` name is a no-op.
        """
        self._write_batch(df, batch, replaced=None)

    def overwrite(self, df: DataFrame, batch: str | None = None) -> None:
        """Like :meth:`append`, but replace all existing rows."""
        self._write_batch(df, batch, replaced=[self._BATCHES])

    def compact(self, min_batches: int = 2) -> None:
        """Compact the table into right-sized files if it has at least ``min_batches`` batches."""
        if len(self._files.glob(f"{self.location}/{self._BATCHES}")) >= min_batches:
            self.overwrite(self.read().hint("rebalance"))

    def publish(self) -> str:
        """Register the table in the catalog and return its SQL name. Later writes are visible."""
        return self.warehouse.catalog.attach(self.name, self.location, self.schema)

    def superseded_folders(self) -> list[str]:
        """List the replaced batch directories. Only reads that started earlier still use them."""
        parent_dirs = ",".join(["_superseded", *self._versions()[:-1]])
        return self._files.glob(
            self._path(f"{{{parent_dirs}}}/{{batch=*,day=*/batch=*}}")
        )

    def shed(self) -> None:
        """Delete the superseded directories written through this ``Warehouse`` instance."""
        for parent_dir in ("_superseded", *self._versions()[:-1]):
            self._files.remove_own(below=self._path(parent_dir))

    def _path(self, relative_path: str) -> str:
        return f"{self._root}/{relative_path}"

    def _find(self, pattern: str) -> list[str]:
        return [
            path.removeprefix(self._path(""))
            for path in self._files.glob(self._path(pattern))
        ]

    def _description(self) -> dict:
        return json.loads(self._read_text(f"{self.location}/{_METADATA_FILE}"))

    def _versions(self) -> list[str]:
        finish_moves(self._files, self._root)
        return self._find("version-*")

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _save(self, df: DataFrame, folder: str, batch: str) -> None:
        df.write.parquet(f"{folder}/batch={batch}")

    def _stage(self, df: DataFrame, staging_dir: str, batch: str) -> None:
        if df.columns:
            self._save(df, self._path(staging_dir), batch)
            self._files.claim(
                self._files.glob(self._path(f"{staging_dir}/{self._BATCHES}"))
            )

    def _write_version(self, df: DataFrame, batch: str) -> None:
        staging_dir = _staging_folder()

        def commit() -> None:
            self._commit([self._as_version(staging_dir, df.schema)], batch)
            if self.warehouse.catalog.has(self.name):
                self.publish()

        submit(
            StagedWrite(
                self.warehouse.spark,
                lambda: self._stage(df, staging_dir, batch),
                commit,
            )
        )

    def _as_version(self, staging_dir: str, schema: StructType) -> Move:
        metadata = {"columns": schema.toNullable().jsonValue(), "day": self.day}
        self._files.write_text(
            self._path(f"{staging_dir}/{_METADATA_FILE}"), json.dumps(metadata)
        )
        latest = max(
            (int(name.removeprefix("version-")) for name in self._versions()), default=0
        )
        return staging_dir, f"version-{latest + 1:08d}"

    def _write_batch(
        self, df: DataFrame, batch: str | None, replaced: list[str] | None
    ) -> None:
        """Write a batch, appending if ``replaced`` is None.

        Otherwise, replace the batches that match its glob patterns, along with any existing
        batches in the partitions being written.
        """
        batch = batch or uuid.uuid4().hex
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"batch name {batch!r} may hold only letters, digits and . _ -"
            )
        if not self.exists():
            self._write_version(df, batch)
        elif self.has_batch(batch):
            _log.info("table %s: batch %s is already stored", self.name, batch)
        else:
            staging_dir = _staging_folder()
            stage = functools.partial(self._stage, self._align(df), staging_dir, batch)
            submit(
                StagedWrite(
                    self.warehouse.spark,
                    stage,
                    lambda: self._show(staging_dir, batch, replaced),
                )
            )

    def _align(self, df: DataFrame) -> DataFrame:
        schema = self.schema
        unknown_columns = [name for name in df.columns if name not in schema.names]
        if unknown_columns:
            raise ValueError(
                f"table {self.name} has no column {', '.join(unknown_columns)}"
            )
        return enforce_max_lengths(df.to(schema), schema)

    def _show(self, staging_dir: str, batch: str, replaced: list[str] | None) -> None:
        version = basename(self.location)
        added = [
            path.removeprefix(f"{staging_dir}/")
            for path in self._find(f"{staging_dir}/{self._BATCHES}")
        ]
        dropped = []
        if replaced is not None:
            patterns = {*replaced, *(path.removesuffix(batch) + "*" for path in added)}
            dropped = [
                path
                for pattern in patterns
                for path in self._find(f"{version}/{pattern}")
            ]
        moves = [
            (path, f"_superseded/{basename(path)}-{uuid.uuid4().hex}")
            for path in dropped
        ]
        moves += [(f"{staging_dir}/{path}", f"{version}/{path}") for path in added]
        self._commit(moves + self._raised_serials(version, staging_dir), batch)

        self._files.claim([self._path(staging_dir)])
        self._files.remove_own(below=self._path(staging_dir))
        if self.warehouse.catalog.has(self.name):
            self._update_catalog(
                added, [path.removeprefix(f"{version}/") for path in dropped]
            )

    def _raised_serials(self, version: str, staging_dir: str) -> list[Move]:
        moves = []
        for marker in self._find(f"{version}/_serials/*/*"):
            column = basename(dirname(marker))
            previous_max = int(basename(marker))
            staged_max = (
                self._scan([self._path(staging_dir)]).agg(F.max(column)).first()[0]
            )
            if staged_max is not None and staged_max > previous_max:
                moves.append((marker, f"{dirname(marker)}/{staged_max}"))
        return moves

    def _commit(self, moves: list[Move], batch: str) -> None:
        move_all(self._files, self._root, moves, receipt=f"_batches/{batch}")
        _log.info("table %s: stored batch %s", self.name, batch)

    def _update_catalog(self, added: list[str], dropped: list[str]) -> None:
        self.publish()


class SparseTable(Table):
    """A table for a small subset filtered from a large input, such as rejected rows."""

    def _save(self, df: DataFrame, folder: str, batch: str) -> None:
        # Rebalance to avoid writing one small file per input task.
        super()._save(df.hint("rebalance"), folder, batch)


class DatedTable(Table):
    """A table partitioned by a date derived from each row, so jobs access only the days they need.

    Rows with a null ``day`` are stored in the null partition, which is addressed as ``None``.
    """

    _BATCHES = "day=*/batch=*"

    def __init__(
        self, warehouse: Warehouse, name: str, day: str, rebalance: bool = True
    ):
        super().__init__(warehouse, name)
        self.day = day
        self._date = expr(f"CAST({day} AS date)")
        self._rebalance = rebalance

    def without_shuffle(self) -> DatedTable:
        """Return this table with rebalancing off, for input already range-partitioned by day."""
        return DatedTable(self.warehouse, self.name, self.day, rebalance=False)

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in ``df``. Low cardinality makes the collect safe."""
        return [row[0] for row in df.select(self._date).distinct().collect()]

    def days(self, since: date = date.min) -> list[date]:
        """List the partition dates on or after ``since``, including those that are now empty."""
        partition_dates = map(
            _parse_day_folder, self._files.glob(f"{self.location}/day=*")
        )
        return [day for day in partition_dates if day is not None and day >= since]

    def read(self, days: Days | None = None, batch: str = "*") -> DataFrame:
        """Read a snapshot of the whole table, or of ``days`` optionally filtered to one batch."""
        if days is None:
            return super().read()
        patterns = [
            f"{self.location}/{_day_folder(day)}/batch={batch}" for day in set(days)
        ]
        return self._scan(
            [path for pattern in patterns for path in self._files.glob(pattern)]
        )

    def replace_days(self, df: DataFrame, days: Days, batch: str | None = None) -> None:
        """Overwrite the partitions for ``days``, plus any other partition present in ``df``."""
        self._write_batch(df, batch, [f"{_day_folder(day)}/batch=*" for day in days])

    def compact(self, min_batches: int = 2) -> None:
        """Compact only the day partitions that have at least ``min_batches`` batches."""
        batch_counts = Counter(
            map(dirname, self._files.glob(f"{self.location}/{self._BATCHES}"))
        )
        if days := [
            _parse_day_folder(folder)
            for folder, count in batch_counts.items()
            if count >= min_batches
        ]:
            self.replace_days(self.read(days), days)

    def publish(self) -> str:
        return self.warehouse.catalog.attach_days(self.name, self.location, self.schema)

    def _save(self, df: DataFrame, folder: str, batch: str) -> None:
        if {"day", "batch"} & set(df.columns):
            raise ValueError(
                f"table {self.name} cannot have a column named day or batch"
            )
        output_df = df.withColumn("day", self._date)
        if self._rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", "day")
        output_df.withColumn("batch", lit(batch)).write.partitionBy(
            "day", "batch"
        ).parquet(folder)

    def _update_catalog(self, added: list[str], dropped: list[str]) -> None:
        self.warehouse.catalog.change_partitions(self.name, added, dropped)


def _staging_folder() -> str:
    return f"_staging/{uuid.uuid4().hex}"


def _day_folder(day: date | None) -> str:
    return f"day={day or NULL_PARTITION}"


def _parse_day_folder(folder: str) -> date | None:
    partition_value = basename(folder).removeprefix("day=")
    return (
        None
        if partition_value == NULL_PARTITION
        else date.fromisoformat(partition_value)
    )
