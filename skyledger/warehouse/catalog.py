"""Registration of warehouse tables and views in the Spark catalog for SQL access."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.sql_text import quoted, sql_literal

# Placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Catalog:
    """Manages the catalog entries of one warehouse.

    ``prefix`` is prepended to each schema name so that several warehouses can share a metastore.
    Tables are registered as external tables, so replacing an entry never touches data files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._spark = spark
        self._root = root
        self._prefix = prefix

    def sql_name(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier for ``schema.table``."""
        schema, table = name.split(".")
        return f"{quoted(self._prefix + schema)}.{quoted(table)}"

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.sql_name(name))

    def publish_view(self, name: str, query: str) -> str:
        """Create or replace a view, and return its SQL name."""
        self._create_schema(name)
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.sql_name(name)

    def attach(self, name: str, path: str, schema: StructType) -> str:
        """Register the Parquet files under ``path`` as a table, and return its SQL name."""
        table = self.sql_name(name)
        if self._is_attached(name) and self._spark.table(table).schema == schema:
            # Alter in place: other sessions could find the table missing during a drop and recreate.
            self._spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(path)}")
            return table
        return self._create_table(
            name, path, schema, "OPTIONS (recursiveFileLookup 'true')"
        )

    def attach_days(self, name: str, path: str, schema: StructType) -> str:
        """Register a table partitioned by ``day`` to enable partition pruning."""
        table = self._create_table(
            name, path, schema, "PARTITIONED BY (day DATE, batch STRING)"
        )
        self._spark.catalog.recoverPartitions(table)
        return table

    def change_partitions(
        self, name: str, added: Sequence[str], dropped: Sequence[str]
    ) -> None:
        """Add and drop catalog partitions, given as paths such as ``day=2024-04-15/batch=a``."""
        alter = f"ALTER TABLE {self.sql_name(name)}"
        if dropped:
            self._spark.sql(
                f"{alter} DROP IF EXISTS {', '.join(map(_partition_spec, dropped))}"
            )
        if added:
            self._spark.sql(
                f"{alter} ADD IF NOT EXISTS {' '.join(map(_partition_spec, added))}"
            )

    def _create_schema(self, name: str) -> None:
        schema, _ = name.split(".")
        # Dropping a schema deletes its directory, so keep it separate from the table data.
        location = sql_literal(f"{self._root}/_catalog/{schema}")
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self._prefix + schema)} LOCATION {location}"
        )

    def _is_attached(self, name: str) -> bool:
        if not self.has(name):
            return False
        if self._spark.catalog.getTable(self.sql_name(name)).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.sql_name(name)} is taken by a view or a managed table"
            )
        return True

    def _create_table(
        self, name: str, path: str, schema: StructType, layout_clause: str
    ) -> str:
        table = self.sql_name(name)
        if self._is_attached(name):
            self._spark.sql(f"DROP TABLE {table}")
        self._create_schema(name)
        self._spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {sql_literal(path)}"
        )
        return table


def _partition_spec(folder: str) -> str:
    assignments = (
        f"{key} = {sql_literal(None if value == NULL_PARTITION else value)}"
        for key, value in (segment.split("=") for segment in folder.split("/"))
    )
    return f"PARTITION ({', '.join(assignments)})"
