import hashlib
import random
from datetime import datetime

from pyspark.sql.functions import col, lit

from skyledger.functions import times
from skyledger.functions.text import normalise_name
from skyledger.operators.columns import conform_to_schema
from skyledger.schemas import INTEGER, NUMBER, TEXT, columns
from tests.builders import make_df, values


def evaluate_expression(spark, sql_type, inputs, expression) -> dict:
    df = make_df(spark, f"value {sql_type}", [(value,) for value in inputs])
    return dict(df.select("value", expression).collect())


def test_parse_local_timestamp_requires_valid_time_and_exact_format(spark):
    valid = {
        "2024-04-03 09:05": datetime(2024, 4, 3, 9, 5),
        "2024-4-3 9:5": datetime(2024, 4, 3, 9, 5),
        "2024-02-29 23:59": datetime(2024, 2, 29, 23, 59),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        None,
        "",
        "pending",
        "2023-02-29 10:00",
        "2024-04-03 24:00",
        "2024-04-03 10:60",
    ]
    invalid += [
        "2024-04-03",
        "2024-04-03 10:00:00",
        "2024-04-03T10:00",
        "24-04-03 10:00",
    ]
    invalid += [
        " 2024-04-03 10:00",
        "2024-04-03 10:00\n",
        "2024-04-03 10:00Z",
        "0000-01-01 10:00",
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], times.parse_local_timestamp("value")
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_epochs_round_trip_within_supported_range(spark):
    in_range = [times.MIN_EPOCH, -1, 0, 1_710_037_800, times.MAX_EPOCH]
    out_of_range = [times.MIN_EPOCH - 1, times.MAX_EPOCH + 1, 2**63 - 1, None]
    round_trip = times.to_seconds(times.from_seconds(col("value")))
    epochs = evaluate_expression(spark, "bigint", in_range + out_of_range, round_trip)
    assert epochs == dict(zip(in_range, in_range)) | dict.fromkeys(out_of_range)


def test_timezone_conversion_requires_exact_zone_name(spark):
    known = {
        "Asia/Kolkata": datetime(2024, 4, 11, 17, 30),
        "Europe/Berlin": datetime(2024, 4, 11, 14),
        "UTC": datetime(2024, 4, 11, 12),
        "EST": datetime(2024, 4, 11, 7),
    }
    unknown = [
        None,
        "",
        "europe/berlin",
        "Europe/Berlin ",
        "+02:00",
        "PST",
        "Z",
        "SystemV/EST5",
    ]
    local_time = times.epoch_to_local_timestamp(
        lit(1_712_836_800), times.resolve_timezone(spark, "value")
    )
    assert evaluate_expression(
        spark, "string", [*known, *unknown], local_time
    ) == known | dict.fromkeys(unknown)


def test_normalise_name_standardises_case_whitespace_and_unicode(spark):
    names = evaluate_expression(
        spark, "string", ["Café", " CAFE\u0301 "], normalise_name(col("value"))
    )
    assert set(names.values()) == {"café"}


def test_conform_to_schema_returns_null_for_missing_columns_and_type_mismatches(spark):
    df = make_df(
        spark, "a double, b string, extra int", [(2.0, "1e2", 1), (2.5, " 3", 1)]
    )
    conformed_df = conform_to_schema(df, columns(a=INTEGER, b=NUMBER, c=TEXT))
    assert values(conformed_df) == [(None, None, None), (2, 100.0, None)]
