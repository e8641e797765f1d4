"""Helpers for adding, casting, validating and naming columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, length, raise_error, when
from pyspark.sql.types import ArrayType, StructField, StructType

from skyledger.functions.sql_text import quoted
from skyledger.functions.text import is_integer_sql, is_number_sql
from skyledger.schemas import BOOLEAN, INTEGER, MAX_LENGTH, NUMBER, TEXT

# SQL predicates for a lossless cast, by (source, target) type. A plain cast is more lenient.
_LOSSLESS_CAST_CHECKS = {
    (NUMBER, INTEGER): lambda value: f"{value} = rint({value})",
    (TEXT, INTEGER): is_integer_sql,
    (TEXT, NUMBER): is_number_sql,
    (BOOLEAN, INTEGER): lambda _: "false",
    (BOOLEAN, NUMBER): lambda _: "false",
}


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so that downstream filters do not re-evaluate it."""
    return df.withColumn(name, explode(array(expr)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to ``schema``; missing columns and incompatible values become null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def build_cast_sql(field: StructField) -> str:
        expr = quoted(field.name) if field.name in source_types else "NULL"
        source_type = source_types.get(field.name)
        target_is_array = isinstance(field.dataType, ArrayType)
        if target_is_array and source_type == TEXT:
            expr = f"from_json({expr}, '{field.dataType.simpleString()}')"
        elif target_is_array != isinstance(source_type, ArrayType):
            expr = "NULL"
        elif cast_check := _LOSSLESS_CAST_CHECKS.get((source_type, field.dataType)):
            expr = f"CASE WHEN {cast_check(expr)} THEN {expr} END"
        return f"try_cast({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

    return df.selectExpr(*map(build_cast_sql, schema))


def enforce_max_lengths(df: DataFrame, schema: StructType) -> DataFrame:
    """Add checks that fail the job if a string exceeds its maximum length in ``schema``."""
    for field in schema:
        if max_length := field.metadata.get(MAX_LENGTH):
            column = col(quoted(field.name))
            length_error = raise_error(
                f"{field.name} is longer than {max_length} characters"
            )
            validated = when(length(column) > max_length, length_error).otherwise(
                column
            )
            df = df.withColumn(field.name, validated)
    return df


def disambiguate_column_names(
    names: Sequence[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append underscores until names are non-empty, unique and not in ``taken``, ignoring case."""
    seen = {"", *map(str.lower, taken)}
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
