"""Primary key and foreign key checks for the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from skyledger.plans.star import Star


def check_keys(star: Star) -> DataFrame:
    """Count each table's rows, and those with a null key, duplicate key or orphaned foreign key.

    Null and the empty string hash to the same value, so dimension rows that differ only in that
    respect share a key and would duplicate fact rows in a join.
    """
    countries = star.countries.read()
    districts = star.districts.read()
    return (
        _check_table_keys(
            star.countries.name, countries, "country_id", countries, "country_id"
        )
        .union(
            _check_table_keys(
                star.districts.name, districts, "district_id", countries, "country_id"
            )
        )
        .union(
            _check_table_keys(
                star.facts.name, star.facts.read(), "id", districts, "district_id"
            )
        )
    )


def _check_table_keys(
    table_name: str,
    df: DataFrame,
    primary_key: str,
    parent_df: DataFrame,
    foreign_key: str,
) -> DataFrame:
    key_counts = df.groupBy(primary_key).agg(count("*").alias("rows"))
    orphan_counts = (
        df.groupBy(foreign_key)
        .count()
        .join(parent_df, foreign_key, "anti")
        .select("count")
    )
    metrics = {
        "row_count": col("rows"),
        "missing_keys": when(col(primary_key).isNull(), col("rows")),
        "shared_keys": when(
            col(primary_key).isNotNull() & (col("rows") > 1), col("rows")
        ),
        "dangling_keys": col("count"),
    }
    return key_counts.unionByName(orphan_counts, allowMissingColumns=True).agg(
        lit(table_name).alias("table_name"),
        *(
            coalesce(F.sum(expr), lit(0)).alias(metric)
            for metric, expr in metrics.items()
        ),
    )
