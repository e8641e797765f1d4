"""Parse records from :func:`skyledger.sources.csv_records.read_records` into typed rows.

Spark's CSV parser reads the fields as strings. Its schema inference would treat ``1d``, ``NaN``
and padded digits as numbers, so types are inferred here instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from skyledger.functions.sql_text import collection_literal, quoted, sql_list
from skyledger.functions.text import is_integer_sql, is_number_sql
from skyledger.operators.columns import with_column_evaluated_once
from skyledger.schemas import INTEGER, NUMBER, TEXT

NULL_FIELDS = ("", "NA")

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
_CANDIDATE_TYPES = (INTEGER, NUMBER, TEXT)
_TYPE_CHECKS = {INTEGER: is_integer_sql, NUMBER: is_number_sql}
_NULL_FIELDS_SQL = sql_list(NULL_FIELDS)
_QUOTED_FIELD = '(?<![^,])"(?:[^"]++|"")*+"'
_HEADER_FIELDS_TYPE = "array<struct<name: string, repeat: int>>"


class HeaderField(NamedTuple):
    """A header field's exact name and its zero-based index among fields with that name."""

    name: str
    repeat: int = 0


class CsvFiles:
    """CSV files with their headers parsed into a ``names`` column. Headers may differ by file."""

    def __init__(self, records: DataFrame):
        field_count = expr(_field_count_sql("header"))
        self._width = records.agg(F.max(field_count)).first()[0] or 0
        names = F.slice(self._fields("header"), 1, field_count)
        self.rows = with_column_evaluated_once(
            records, "names", transform(names, _null_to_empty)
        )

    def headings(self) -> list[HeaderField]:
        """Return the distinct header fields, ordered by their earliest position in any file."""
        repeat_sql = (
            "size(filter(slice(names, 1, position), other -> other = name)) AS repeat"
        )
        header_fields_df = (
            self.rows.select("names")
            .distinct()
            .selectExpr("names", "posexplode(names) AS (position, name)")
            .selectExpr("position", "name", repeat_sql)
            .groupBy("name", "repeat")
            .agg(F.min("position").alias("position"))
        )
        sorted_fields = sorted(
            header_fields_df.select("position", "name", "repeat").collect()
        )
        return [HeaderField(name, repeat) for _, name, repeat in sorted_fields]

    def cells(
        self, header_fields: Sequence[HeaderField], wanted: Column | None = None
    ) -> DataFrame:
        """Parse each ``record`` into string ``cells`` in the order of ``header_fields``.

        ``wanted`` optionally filters the files. Cells missing from a file or a short record are
        null. A record with more fields than its header is not parsed and has its ``reason`` set
        to ``too_many_fields``.
        """
        header_array = collection_literal(
            [field._asdict() for field in header_fields], _HEADER_FIELDS_TYPE
        )

        def find_position(field: Column) -> Column:
            indexes = sequence(lit(0), size("names") - 1)
            matches = F.filter(
                indexes, lambda index: col("names")[index] == field["name"]
            )
            return get(matches, field["repeat"])

        files_df = self.rows if wanted is None else self.rows.filter(wanted)
        layout = {"size": size("names"), "at": transform(header_array, find_position)}
        records = files_df.withColumns(layout).withColumn("record", explode("records"))
        fields = when(
            expr(_field_count_sql("record")) <= col("size"), self._fields("record")
        )
        cell_exprs = (
            f"get(fields, at[{index}])" for index in range(len(header_fields))
        )
        cells_sql = ", ".join(
            f"if({cell} IN ({_NULL_FIELDS_SQL}), NULL, {cell})" for cell in cell_exprs
        )
        return with_column_evaluated_once(records, "fields", fields).selectExpr(
            "file",
            "record",
            "if(fields IS NULL, 'too_many_fields', NULL) AS reason",
            f"CAST(array({cells_sql}) AS array<string>) AS cells",
        )

    def _fields(self, record_col: str) -> Column:
        """Parse a record into fields, null-padded to the widest header's field count plus one."""
        names = [f"field{index}" for index in range(self._width + 1)]
        padded_sql = f"concat({record_col}, repeat(',', {len(names)} - {_field_count_sql(record_col)}))"
        schema = ", ".join(f"{name} string" for name in names)
        options = f"""map('escape', '"', 'maxColumns', '{2 * len(names)}')"""
        parsed_sql = f"from_csv({padded_sql}, '{schema}', {options})"
        fields_sql = ", ".join(f"parsed.{name}" for name in names)
        return expr(f"transform(array({parsed_sql}), parsed -> array({fields_sql}))[0]")


def infer_types(cells_df: DataFrame, num_columns: int) -> list[DataType]:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column."""
    type_index_exprs = (
        f"max(CASE WHEN {is_integer_sql(cell)} THEN 0 WHEN {is_number_sql(cell)} THEN 1 "
        f"WHEN {cell} IS NOT NULL THEN 2 END)"
        for cell in (f"cells[{index}]" for index in range(num_columns))
    )
    return (
        [
            _CANDIDATE_TYPES[type_index or 0]
            for type_index in cells_df.selectExpr(*type_index_exprs).first()
        ]
        if num_columns
        else []
    )


def check_types(cells_df: DataFrame, schema: StructType) -> DataFrame:
    """Set ``reason`` to ``wrong_type`` for records with a type mismatch, unless already set."""
    if unsupported := [
        field.name for field in schema if field.dataType not in _CANDIDATE_TYPES
    ]:
        raise ValueError(f"columns {unsupported} are not bigint, double or text")
    mismatch_exprs = [
        f"NOT {_TYPE_CHECKS[field.dataType](f'cells[{index}]')}"
        for index, field in enumerate(schema)
        if field.dataType in _TYPE_CHECKS
    ]
    has_mismatch = expr(
        f"array_contains(array({', '.join(['false', *mismatch_exprs])}), true)"
    )
    return cells_df.withColumn(
        "reason", coalesce("reason", when(has_mismatch, "wrong_type"))
    )


def cast_valid_records(cells_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the records with no rejection reason, cast to ``schema``."""
    cast_exprs = (
        f"CAST(cells[{index}] AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    )
    return cells_df.filter("reason IS NULL").selectExpr(*cast_exprs)


def select_rejected_records(cells_df: DataFrame) -> DataFrame:
    """Return the ``file``, ``record`` and ``reason`` of each rejected record."""
    return cells_df.filter("reason IS NOT NULL").drop("cells")


def _field_count_sql(record_col: str) -> str:
    """Build SQL for a record's field count: the number of unquoted commas plus one."""
    return f"size(split(regexp_replace({record_col}, '{_QUOTED_FIELD}', ''), ','))"


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
