"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from skyledger.queries.lookup import find_query
from skyledger.warehouse.scratch import scratch_folder


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        find_query(name)(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    """
    air_weather_correlation approx_measure_quantiles condition_mix country_month_rollup
    fetch_health flatten_current history_revisions hottest_districts hourly_gap_fill
    local_clock_audit missing_day_plan payload_schema_drift poll_gaps pollution_episodes
    rain_chance_calibration rain_spells raw_column_profile rolling_day_weather snapshot_vs_history
    star_reconciliation temperature_anomalies temperature_grid unnest_hourly utc_hourly_series
    wind_rose
    """.split(),
)
def test_reports_avoid_single_partitions_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python", plan_of(name)
    )


def test_unnest_hourly_parses_json_once_without_shuffle(plan_of):
    plan = plan_of("unnest_hourly")
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_readings_prune_columns_and_deduplicate_before_shuffle(plan_of):
    plan = plan_of("temperature_anomalies")
    assert "partial_max(struct(localtime_epoch" in plan
    assert re.search(r"ReadSchema: .*,temp_c:double>", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(tz_id\)", plan)


def test_ranking_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("hottest_districts")


@pytest.mark.parametrize("name", ["country_month_rollup", "hottest_districts"])
def test_district_reports_scan_raw_table_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark)
