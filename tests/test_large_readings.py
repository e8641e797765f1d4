"""Test deduplicating to the latest readings when the input is too large to sort in one task."""

import math
import re
from datetime import datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from skyledger.learning import sensor_faults, skies
from skyledger.operators import sizing
from skyledger.operators.readings import select_valid_hours, deduplicate_hours
from skyledger.plans import corrections
from skyledger.schemas import RAW_HOURS, SNAPSHOTS
from skyledger.warehouse import checkpoint
from tests.builders import make_df, make_raw_row, values

HOURS = [
    (f"Place {place:02}", datetime(2024, 4, day, hour))
    for place in range(20)
    for day in (10, 11, 12)
    for hour in range(24)
]
LATEST_READINGS = [(name, time, 2.0) for name, time in HOURS]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 250)


def create_duplicate_readings_df(spark, extra_duplicates: int = 0):
    """Create two versions of each hourly reading, plus extra stale duplicates of the first one."""
    readings = [(*hour, version) for hour in HOURS for version in (2, 1)]
    rows = [
        make_raw_row(
            f"{time:%Y-%m-%d %H:%M}",
            name=name,
            localtime_epoch=version,
            temp_c=float(version),
        )
        for name, time, version in readings + [(*HOURS[0], 0)] * extra_duplicates
    ]
    return make_df(spark, RAW_HOURS, rows)


def test_upsert_shuffles_once_and_limits_output_files(
    spark, warehouse, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if "day" in writer._df.columns:
            writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    table = corrections.hourly_table(warehouse, corrections.HOURLY_TABLE)
    corrections.upsert_hours(create_duplicate_readings_df(spark), table)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert values(table.read(), "name", "time_recorded", "temp_c") == LATEST_READINGS
    assert (
        len(table.read().inputFiles())
        <= max(12, spark.sparkContext.defaultParallelism) + 2
    )


@pytest.mark.parametrize("more_copies", [0, 1000])
def test_model_input_is_deduplicated_with_bounded_partition_size(
    spark, capsys, more_copies
):
    hours_df = skies.prepare(create_duplicate_readings_df(spark, more_copies))
    hours_df.explain()
    assert values(hours_df, "name", "time_recorded", "temp_c") == LATEST_READINGS
    assert max(values(hours_df.groupBy(spark_partition_id()).count(), "count")) <= 250
    deduplicates_early = "ENSURE_REQUIREMENTS" in capsys.readouterr().out
    assert deduplicates_early == (more_copies > 0)


@pytest.mark.parametrize("more_copies", [0, 1000])
def test_compaction_counts_all_duplicates_with_bounded_partition_size(
    spark, warehouse, more_copies
):
    table = warehouse.table(corrections.HOURLY_TABLE)
    corrections.compact_hours(create_duplicate_readings_df(spark, more_copies), table)
    actual = values(table.read(), "name", "time_recorded", "temp_c", "copies")
    assert actual == [
        (*LATEST_READINGS[0], 2 + more_copies),
        *((*row, 2) for row in LATEST_READINGS[1:]),
    ]
    assert (
        max(values(table.read().groupBy("_metadata.file_name").count(), "count")) <= 250
    )


def compacted(raw):
    return deduplicate_hours(select_valid_hours(raw))


@pytest.mark.parametrize("choose", [skies.prepare, compacted])
def test_deduplication_uses_one_shuffle_and_one_sort(spark, capsys, choose):
    choose(create_duplicate_readings_df(spark)).explain()
    assert re.findall(r"\b(?:Sort|Exchange)\b", capsys.readouterr().out) == [
        "Sort",
        "Exchange",
    ]


@pytest.mark.parametrize("choose", [skies.prepare, compacted])
def test_deduplication_of_edge_case_values_is_independent_of_task_count(
    spark, monkeypatch, choose
):
    readings = list(
        product([None, 1], [None, "", "Fog"], [None, -1.0, math.inf, math.nan])
    )
    rows = [
        make_raw_row(name=str(place), lat=lat, lon=math.nan, localtime_epoch=epoch)
        | {"condition_text": text, "uv": uv}
        for place, duplicate_pair in enumerate(product(readings, repeat=2))
        for lat, (epoch, text, uv) in zip([-0.0, 0.0], duplicate_pair, strict=True)
    ]
    raw_df = make_df(spark, RAW_HOURS, rows)
    multi_task_result = sorted(map(repr, choose(raw_df).collect()))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 250_000)
    assert multi_task_result == sorted(map(repr, choose(raw_df).collect()))
    assert len(multi_task_result) == len(readings) ** 2


def test_task_count_estimate_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    df = spark.range(4_000_000).selectExpr("id % 2 AS key")
    assert len({sizing.estimate_workload(df, ["key"]).tasks for _ in range(4)}) == 1


def create_skewed_day_df(spark):
    """Create 100 distinct readings for each hour of a single place and day."""
    rows = [
        make_raw_row(
            f"2024-04-11 {hour}:00", localtime_epoch=version // 2, temp_c=float(version)
        )
        for version in range(100)
        for hour in range(24)
    ]
    return checkpoint(make_df(spark, RAW_HOURS, rows))


def get_operators_after_scans(df, capsys) -> set[str]:
    df.explain()
    operators = re.findall("Sort|Exchange|Scan", capsys.readouterr().out)
    return {parent for parent, child in pairwise(operators) if child == "Scan"}


def test_skewed_day_is_repartitioned_before_compaction(spark, capsys):
    latest_df = deduplicate_hours(select_valid_hours(create_skewed_day_df(spark)))
    assert get_operators_after_scans(latest_df, capsys) == {"Exchange"}
    expected = [(datetime(2024, 4, 11, hour), 99.0, 100) for hour in range(24)]
    assert values(latest_df, "time_recorded", "temp_c", "copies") == expected


def test_skewed_day_is_repartitioned_before_model_input_deduplication(spark, capsys):
    hours_df = skies.prepare(create_skewed_day_df(spark))
    assert get_operators_after_scans(hours_df, capsys) == {"Exchange"}
    expected = [(datetime(2024, 4, 11, hour), 99.0) for hour in range(24)]
    assert values(hours_df, "time_recorded", "temp_c") == expected


def test_daily_fault_metrics_partition_count_scales_with_input_size(spark, monkeypatch):
    raw_df = create_duplicate_readings_df(spark, 0)
    empty_polls_df = spark.createDataFrame([], SNAPSHOTS)
    metrics_df = sensor_faults.compute_daily_fault_metrics(raw_df, empty_polls_df)
    assert (
        metrics_df.rdd.getNumPartitions() >= raw_df.count() / sizing.ROWS_PER_TASK > 1
    )
    multi_task_result = sorted(metrics_df.collect())
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 250_000)
    assert multi_task_result == sorted(
        sensor_faults.compute_daily_fault_metrics(raw_df, empty_polls_df).collect()
    )
