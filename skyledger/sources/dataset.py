"""Read a directory of exported warehouse inputs, with one Parquet table per input."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

TABLES = {
    "watch_list": schemas.WATCH_LIST,
    "history_responses": schemas.HISTORY_RESPONSES,
    "current_responses": schemas.POLLS,
    "csv_files": schemas.CSV_DELIVERIES,
    "weather_daily": schemas.RAW_HOURS,
    "weather_data": schemas.SNAPSHOTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
