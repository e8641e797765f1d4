"""Test approximate distinct counts and quantiles against exact results."""

import numpy as np

from skyledger.functions.measures import PLAUSIBLE_RANGES
from skyledger.queries.quality import approx_coverage_counts
from skyledger.queries.reports import approx_measure_quantiles
from skyledger.queries.statements import build_statement
from tests.comparing import run_sql


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row for row in approx_coverage_counts(spark, data_dir).collect()
    }
    exact_rows = run_sql(
        build_statement("partial/exact_coverage"), data_dir
    ).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[exact["grain"], exact["period_start"]]
        assert estimate.raw_rows == exact["raw_rows"]
        for metric in ("places", "place_hours"):
            assert abs(estimate[metric] - exact[metric]) <= max(2, 0.05 * exact[metric])


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    raw_pdf = run_sql("SELECT * FROM weather_daily", data_dir).to_pandas()
    estimates = approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == raw_pdf.country.nunique(dropna=False) * 4 * 5
    for country, measure, percentile, count, estimate in estimates:
        readings = raw_pdf.loc[raw_pdf.country.isin([country]), measure]
        valid_readings = readings[
            readings.between(*PLAUSIBLE_RANGES[measure])
        ].to_numpy()
        assert count == len(valid_readings) and estimate in valid_readings
        assert (
            np.sum(valid_readings < estimate) <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            np.sum(valid_readings <= estimate) >= (percentile / 100 - 0.005) * count - 1
        )
