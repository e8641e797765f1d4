"""Load directories of CSV files."""

from pyspark.sql.functions import array_distinct, array_except, col, size

from skyledger.functions.sql_text import collection_literal
from skyledger.operators.columns import disambiguate_column_names
from skyledger.plans.quarantine import get_quarantine_table
from skyledger.plans.targets import Target
from skyledger.schemas import columns
from skyledger.sources.csv_records import read_records
from skyledger.sources.csv_types import (
    CsvFiles,
    HeaderField,
    check_types,
    infer_types,
    select_rejected_records,
    cast_valid_records,
)
from skyledger.warehouse import Table, cached, writing_together

CSV_TABLE = "raw.weather"


def replace_from_csv(input_dir: str, target: Target) -> None:
    """Overwrite the data and schema of ``target`` from CSV files, inferring column types.

    Every header field becomes a column. Names that are empty, duplicated or differ only by case
    are padded with underscores, with lowercase names taking priority. Records with more fields
    than their header are quarantined. If the read fails, the existing table is left unchanged.
    """
    files = CsvFiles(read_records(target.warehouse.spark, input_dir))
    header_fields = files.headings()
    by_priority = sorted(
        header_fields, key=lambda h: (h.repeat, h.name != h.name.lower())
    )
    column_names = dict(
        zip(
            by_priority,
            disambiguate_column_names([field.name for field in by_priority]),
        )
    )
    with cached(files.cells(header_fields)) as cells, writing_together():
        types = infer_types(cells, len(header_fields))
        schema = columns(**dict(zip(map(column_names.get, header_fields), types)))
        get_quarantine_table(target, "records").replace(select_rejected_records(cells))
        target.replace(cast_valid_records(cells, schema))


def append_from_csv(input_dir: str, target: Table) -> None:
    """Append CSV files to an existing table by column name, without changing its schema.

    An entire file is quarantined if its header has duplicate or unknown columns. Records with too
    many fields or a type mismatch are quarantined individually.
    """
    schema = target.schema
    files = CsvFiles(read_records(target.warehouse.spark, input_dir))
    unknown_columns = array_except(
        "names", collection_literal(schema.names, "array<string>")
    )
    is_rejected = (size(unknown_columns) > 0) | (
        size(array_distinct("names")) < size("names")
    )
    rejected_files = files.rows.filter(is_rejected).select(
        "file", col("names").alias("header"), unknown_columns.alias("unknown_columns")
    )
    raw_cells = files.cells(list(map(HeaderField, schema.names)), wanted=~is_rejected)
    with cached(check_types(raw_cells, schema)) as cells, writing_together():
        get_quarantine_table(target, "appended_files").append(rejected_files.distinct())
        get_quarantine_table(target, "appended_records").append(
            select_rejected_records(cells)
        )
        target.append(cast_valid_records(cells, schema))
