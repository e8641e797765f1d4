"""Edge-case tests that compare report output with hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from skyledger.learning.climates import aggregate_location_climates
from skyledger.quality.coverage import incomplete_days
from skyledger.queries import quality, reports
from skyledger.reports.grid import gridded_temperatures
from skyledger.schemas import RAW_HOURS
from tests.builders import (
    NOON,
    make_df,
    make_history_body,
    hour,
    make_poll,
    make_poll_body,
    make_raw_row,
    make_response,
    values,
    write_dataset,
)

DAY = date(2024, 4, 11)


def test_anomaly_requires_twelve_readings_nonzero_stddev_and_z_score_above_three(
    spark, tmp_path
):
    temperatures_by_location = {
        "twelve": [0] * 11 + [12],
        "eleven": [0] * 10 + [12],
        "one impossible": [0] * 10 + [12, 60.1],
        "constant": [0.1] * 12,
        # Mean 0 and sum of squares 48 give a sample stddev of 2, so 6 has a z-score of exactly 3.
        "on the line": [-2] * 3 + [0] * 9 + [6],
    }
    raw_rows = [
        make_raw_row(f"2024-04-{day} 9:00", name=name, temp_c=float(temp_c))
        for name, temperatures in temperatures_by_location.items()
        for day, temp_c in enumerate(temperatures, start=1)
    ]
    anomalies_df = reports.temperature_anomalies(
        spark, write_dataset(tmp_path, weather_daily=raw_rows + raw_rows)
    )
    assert values(anomalies_df, "name", "time_recorded") == [
        ("twelve", datetime(2024, 4, 12, 9))
    ]
    [stats] = values(anomalies_df, "normal_c", "spread_c", "z_score")
    assert stats == pytest.approx((1, math.sqrt(12), 11 / math.sqrt(12)))


def test_revisions_compare_max_temperature_of_first_and_last_response(spark, tmp_path):
    readings_by_time = {
        "01:00": [(1, 5.0), (1, 7.0), (2, 9.0)],
        "02:00": [(1, 8.0), (2, 9.0)],
        "03:00": [(None, 1.0), (1, 61.0), (2, 8.0)],
    }
    raw_rows = [
        make_raw_row(f"2024-04-11 {time_of_day}", localtime_epoch=epoch, temp_c=temp_c)
        for time_of_day, readings in readings_by_time.items()
        for epoch, temp_c in readings
    ]
    hours = (hour(f"2024-4-11 {hour_of_day}:0", temp_c=8) for hour_of_day in (1, 2, 3))
    latest_response = make_response(
        1, DAY, make_history_body(*hours, localtime_epoch=3)
    )
    dataset_dir = write_dataset(
        tmp_path, weather_daily=raw_rows, history_responses=[latest_response]
    )
    columns = ["answers", "first_epoch", "first_temp_c", "last_epoch", "last_temp_c"]
    revisions = values(
        quality.history_revisions(spark, dataset_dir), "time_recorded", *columns
    )
    assert revisions == [(datetime(2024, 4, 11, 1), 3, 1, 7.0, 3, 8.0)]


def test_freshness_measures_valid_response_lag_from_latest_call_of_any_kind(
    spark, tmp_path
):
    dataset_dir = write_dataset(
        tmp_path,
        watch_list=[
            {"location_id": 1, "q": "both", "active": True, "polled": True},
            {"location_id": 2, "q": "never answered", "active": True},
            {"location_id": 3, "q": "off"},
        ],
        history_responses=[
            make_response(1, DAY, make_history_body()),
            make_response(3, DAY, "<html>"),
        ],
        current_responses=[
            make_poll(1, make_poll_body()),
            make_poll(2, make_poll_body(), location_id=3),
        ],
    )
    assert values(quality.feed_freshness(spark, dataset_dir)) == [
        ("current", 1, "both", NOON + timedelta(minutes=30), 1800),
        ("history", 1, "both", NOON + timedelta(minutes=1), 120),
        ("history", 2, "never answered", None, None),
    ]


def test_climate_averages_in_range_values_per_metric_from_latest_responses(spark):
    raw_rows = [
        make_raw_row(
            "2024-04-11 0:00", localtime_epoch=1, temp_c=30.0, humidity=0, wind_kph=1.0
        ),
        make_raw_row(
            "2024-04-11 0:00", temp_c=60.0, humidity=255, wind_kph=410.0, precip_mm=-1.0
        ),
        make_raw_row(
            "2024-04-11 1:00", temp_c=-90.0, humidity=100, wind_kph=410.5, precip_mm=0.0
        ),
        make_raw_row("2024-04-11 2:00", temp_c=60.5, humidity=50, precip_mm=3.0),
        make_raw_row(name="no rain gauge", humidity=1, wind_kph=1.0),
    ]
    [climate] = values(aggregate_location_climates(make_df(spark, RAW_HOURS, raw_rows)))
    assert climate[-4:] == (-15, 75, 410, 1.5)


def test_date_gap_from_mistyped_year_is_distributed_across_partitions(spark):
    raw_df = make_df(
        spark,
        RAW_HOURS,
        [make_raw_row("2024-04-11 00:00"), make_raw_row("2124-04-11 00:00")],
    )
    partition_ids_df = incomplete_days(raw_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = values(partition_ids_df.groupBy("task").count())
    assert (
        sum(count for _, count in partition_sizes) == 36_525
        and len(partition_sizes) == 8
    )


def test_grid_wraps_around_pole_and_antimeridian(spark):
    locations = [
        (90.0, 0.0, -30.0),
        (0.0, 180.0, 20.0),
        (0.0, 179.75, 30.0),
        (0.001, -180.0, 10.0),
    ]
    raw_rows = [
        make_raw_row(lat=lat, lon=lon, temp_c=temp_c) for lat, lon, temp_c in locations
    ]
    grid_df = gridded_temperatures(make_df(spark, RAW_HOURS, raw_rows))
    polar_counts_df = (
        grid_df.filter("grid_lat > 80").groupBy("grid_lat", "places").count()
    )
    assert values(polar_counts_df) == [(89.75, 1, 1440), (90, 1, 1440)]
    neighbor_weight = (6371 * math.radians(0.25)) ** -2
    [point] = values(
        grid_df.filter("grid_lat = 0 AND grid_lon = -180"), "places", "mean_temp_c"
    )
    assert point == pytest.approx(
        (3, (20 + 10 + 30 * neighbor_weight) / (2 + neighbor_weight))
    )


def test_location_is_counted_in_every_associated_country(spark, tmp_path):
    raw_rows = [
        make_raw_row("2024-04-11 01:00", country="North", temp_c=10.0),
        make_raw_row("2024-04-11 02:00", country=None, temp_c=20.0),
        make_raw_row("2024-04-12 01:00", country="North", temp_c=60.1),
        make_raw_row("no time", country="South", temp_c=50.0),
        make_raw_row(name="Stateless", country=None, temp_c=40.0),
        make_raw_row(name=None, country="West", temp_c=40.0),
    ]
    dataset_dir = write_dataset(tmp_path, weather_daily=raw_rows)
    hottest_df = reports.hottest_districts(spark, dataset_dir)
    assert values(hottest_df, "country", "dt", "heat_rank", "max_temp_c") == [
        ("North", DAY, 1, 20.0),
        ("South", DAY, 1, 20.0),
    ]
    rollup_df = reports.country_month_rollup(spark, dataset_dir)
    assert values(
        rollup_df, "grain", "country", "facts", "districts", "mean_temp_c"
    ) == [
        ("country", "North", 3, 1, 15.0),
        ("country", "South", 3, 1, 15.0),
        ("month", "North", 3, 1, 15.0),
        ("month", "South", 3, 1, 15.0),
        ("total", None, 6, 2, 15.0),
    ]
