"""Data quality checks and profiling for the raw hourly table."""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    nullif,
    split,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from skyledger.functions.measures import is_plausible
from skyledger.functions.sql_text import collection_literal
from skyledger.operators.readings import READING_KEY, has_place, select_valid_hours
from skyledger.schemas import PLACE
from skyledger.warehouse import Table, writing_together

RANGE_RULES = (
    "temp_c",
    "humidity",
    "cloud",
    "pressure_mb",
    "wind_kph",
    "wind_degree",
    "precip_mm",
)
UNIT_TOLERANCE = 0.25
KM_PER_MILE = 1.609344


def failed_rules() -> Column:
    """Return the sorted names of the rules a raw row violates. A rule with a null input passes."""
    fahrenheit = 1.8 * col("temp_c") + 32
    violations = {name: ~is_plausible(name) for name in RANGE_RULES} | {
        "temp_units": F.abs(col("temp_f") - fahrenheit) > UNIT_TOLERANCE,
        "wind_units": F.abs(col("wind_kph") - KM_PER_MILE * col("wind_mph"))
        > UNIT_TOLERANCE,
    }
    rule_names = concat_ws(
        ",", *(when(violations[name], name) for name in sorted(violations))
    )
    return split(nullif(rule_names, lit("")), ",")


def split_by_rules(raw: DataFrame, clean_table: Table, quarantine_table: Table) -> None:
    """Write valid rows to ``clean_table`` and quarantine the rest with their failed rules."""
    flagged = raw.withColumn("failed_rules", failed_rules())
    with writing_together():
        quarantine_table.replace(flagged.filter(col("failed_rules").isNotNull()))
        clean_table.replace(
            flagged.filter(col("failed_rules").isNull()).drop("failed_rules")
        )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and range or maximum string length.

    Columns of the same type are unpivoted and aggregated together, so each column is read once
    and keeps its exact values.
    """
    data_types = dict.fromkeys(field.dataType for field in raw.schema)
    value_counts = functools.reduce(
        DataFrame.union, (_value_counts(raw, data_type) for data_type in data_types)
    )
    names = explode(collection_literal(raw.columns, "array<string>"))
    # Add a placeholder per column so that every column is profiled even if the table is empty.
    placeholders = raw.sparkSession.range(0, 1, 1, 1).select(names.alias("column_name"))
    row_count = coalesce("rows", lit(0))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(col("is_null"), row_count).otherwise(0)).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max("length").alias("max_length"),
        )
    )


def _value_counts(raw: DataFrame, data_type: DataType) -> DataFrame:
    names = [field.name for field in raw.schema if field.dataType == data_type]
    value = col("value")
    number = value if isinstance(data_type, NumericType) else lit(None)
    length = F.length(value) if isinstance(data_type, StringType) else lit(None)
    return (
        raw.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
        .select(
            "column_name",
            "rows",
            value.isNull().alias("is_null"),
            number.cast("double").alias("number"),
            length.cast("bigint").alias("length"),
        )
    )


def reconcile_star(raw: DataFrame) -> DataFrame:
    """Count raw rows per country that the district dimension join drops, keeps once or fans out."""
    place_counts = raw.groupBy(*PLACE, "country").agg(count("*").alias("rows"))
    district_count = when(
        has_place(), count("country").over(Window.partitionBy(*PLACE))
    )
    facts_per_row = col("districts")
    conditions = {
        "raw_rows": lit(True),
        "no_place": facts_per_row.isNull(),
        "no_district": facts_per_row == 0,
        "matched_once": facts_per_row == 1,
        "multiplied": facts_per_row > 1,
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        place_counts.withColumn("districts", district_count)
        .groupBy("country")
        .agg(
            *(
                count_rows_where(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum(col("rows") * coalesce(facts_per_row, lit(0))).alias("fact_rows"),
        )
    )


def revised_temperatures(raw: DataFrame) -> DataFrame:
    """Return the hours whose temperature differs between the first and latest response."""
    versions = (
        select_valid_hours(raw)
        .filter(col("localtime_epoch").isNotNull() & is_plausible("temp_c"))
        .groupBy(*READING_KEY, "localtime_epoch")
        .agg(F.max("temp_c").alias("temp_c"))
    )
    hourly_summary = versions.groupBy(*READING_KEY).agg(
        count("*").alias("answers"),
        F.min("localtime_epoch").alias("first_epoch"),
        min_by("temp_c", "localtime_epoch").alias("first_temp_c"),
        F.max("localtime_epoch").alias("last_epoch"),
        max_by("temp_c", "localtime_epoch").alias("last_temp_c"),
    )
    return hourly_summary.filter(col("first_temp_c") != col("last_temp_c"))
