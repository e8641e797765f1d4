"""Test daily sensor fault metrics on a series that spans multiple time blocks."""

from datetime import datetime, timedelta

import pytest

from skyledger.learning.sensor_faults import compute_daily_fault_metrics
from skyledger.schemas import RAW_HOURS, SNAPSHOTS
from tests.builders import make_df, make_raw_row, values

# This date is the last day of both a reading-level block and a day-level block.
START = datetime(2023, 12, 20)


def test_fault_metrics_span_blocks_and_add_two_shuffles_after_deduplication(
    spark, capsys
):
    temperatures = [10.0] * 23 + [16.0] + [12.0] * 24
    rows = [
        make_raw_row(f"{START + timedelta(hours=offset):%Y-%m-%d %H:%M}", temp_c=value)
        for offset, value in enumerate(temperatures)
    ]
    metrics_df = compute_daily_fault_metrics(
        make_df(spark, RAW_HOURS, rows), make_df(spark, SNAPSHOTS, []).limit(0)
    )
    metrics_df.explain()
    temperature_metrics_df = metrics_df.filter("measure = 'temp_c'")
    actual = values(temperature_metrics_df, "dt", "readings", "stuck", "spike", "drift")
    assert [row[1:] for row in actual] == [
        pytest.approx((24, 21 / 22, 4.0, None)),
        pytest.approx((24, 22 / 24, 0.0, (23 * 2 - 4) / 24)),
    ]
    assert capsys.readouterr().out.count("Exchange") == 3
