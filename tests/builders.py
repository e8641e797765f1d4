"""Test data builders. All locations, readings and responses are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, rand, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.dataset import TABLES, table_path

NOON = datetime(2024, 4, 11, 12)
LOCATION = {
    "name": "Eastwick",
    "region": "Lowlands",
    "country": "Northland",
    "lat": 50.25,
    "lon": 8.5,
    "tz_id": "Europe/Berlin",
    "localtime_epoch": 1_712_836_800,
    "localtime": "2024-04-11 14:00",
}


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted nulls first: scalars for one column, otherwise tuples."""
    rows = df.select(*(columns or ["*"])).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` modified so that any task that evaluates ``column`` fails."""
    return df.withColumn(
        column, when(rand() < 2, raise_error("stopped")).otherwise(col(column))
    )


def make_raw_row(time: str | None = "2024-04-11 00:00", **overrides) -> dict:
    return {**LOCATION, "time": time, "temp_c": 10.0, **overrides}


def hour(time: str | None = "2024-04-11 00:00", **overrides) -> dict:
    return {
        "time": time,
        "temp_c": 10.5,
        "humidity": 70,
        "condition": {"text": "Fair"},
        **overrides,
    }


def make_history_body(*hours: dict, **location) -> str:
    days = [{"hour": list(hours)}]
    return json.dumps(
        {"location": {**LOCATION, **location}, "forecast": {"forecastday": days}}
    )


def make_response(seq_no: int, day: date, body: str | None, **overrides) -> dict:
    return {
        "response_id": seq_no,
        "location_id": 1,
        "dt": day,
        "fetched_at": NOON + timedelta(minutes=seq_no),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_poll_body(location: dict | None = None, **current) -> str:
    reading = {
        "last_updated_epoch": 1_712_836_800,
        "last_updated": "2024-04-11 14:00",
        "temp_c": 9,
    }
    return json.dumps(
        {"location": {**LOCATION, **(location or {})}, "current": reading | current}
    )


def make_poll(
    seq_no: int, body: str | None, minutes: float | None = None, **overrides
) -> dict:
    """Build a poll record timestamped ``minutes`` after noon (default: ``30 * seq_no``)."""
    polled_at = NOON + timedelta(minutes=30 * seq_no if minutes is None else minutes)
    return {
        "poll_id": seq_no,
        "location_id": 1,
        "polled_at": polled_at,
        "landed_at": polled_at,
        "http_status": 200,
        "body": body,
        **overrides,
    }
