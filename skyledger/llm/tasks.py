"""Helpers for running this package's vectorised code in Spark's Python workers."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from skyledger.llm.ragged import Ragged, iter_row_slices
from skyledger.warehouse import scratch_folder
from skyledger.warehouse.folders import FileSystem

# Texts are processed in slices of this size. Worker memory scales with this or the longest text.
SLICE_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on current and future executors, once per application."""
    context = spark.sparkContext
    # A package imported from an archive was already distributed with the application's files.
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    fs = FileSystem(spark, scratch_folder(spark))
    path = f"{fs.root}/{_PACKAGE_DIR.name}-{Path(fs.root).name}.zip"
    fs.write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker caches it across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def sanitise_text(text_col: str = "text") -> Column:
    """Sanitise a text column for all operators: null becomes empty and invalid UTF-8 U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF that returns one value per text."""
    broadcast_func = broadcast_value(spark, func)

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(batch) for batch in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return apply_to_slices.asNondeterministic()(sanitise_text(text_col))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` bytes, in order, without splitting any text."""
    return (
        texts[rows]
        for rows in iter_row_slices(Ragged.from_arrow(texts).bounds, slice_bytes)
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
