"""Registry of the reports and data quality checks that can be scheduled against a warehouse."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from skyledger.quality import (
    clocks,
    coverage,
    neighbours,
    raw_table,
    responses,
    searches,
)
from skyledger.reports import air, countries, grid, places, rain, series

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "air_weather_correlation": air.weather_correlations,
    "approx_measure_quantiles": countries.measure_quantiles,
    "condition_mix": countries.weekly_skies,
    "country_month_rollup": countries.monthly_temperatures,
    "daily_air_quality": air.summarise_air,
    "daily_place_summary": places.summarise_days,
    "feed_freshness": searches.freshness,
    "fetch_health": responses.call_outcomes,
    "history_revisions": raw_table.revised_temperatures,
    "hottest_districts": countries.daily_heat_ranking,
    "hourly_gap_fill": series.regular_temperatures,
    "local_clock_audit": clocks.clock_mismatches,
    "missing_day_plan": coverage.incomplete_days,
    "nearest_places": places.fallback_places,
    "neighbour_temperature_check": neighbours.temperature_outliers,
    "payload_schema_drift": responses.key_paths,
    "place_alias_groups": places.alias_groups,
    "poll_gaps": coverage.missed_ticks,
    "pollution_episodes": air.unhealthy_episodes,
    "rain_chance_calibration": countries.rain_chance_scores,
    "rain_spells": rain.wet_spells,
    "rain_systems": rain.wet_systems,
    "raw_column_profile": raw_table.profile_columns,
    "redundant_searches": searches.duplicates,
    "rolling_day_weather": series.trailing_day,
    "snapshot_vs_history": clocks.compare_feeds,
    "star_reconciliation": raw_table.reconcile_star,
    "temperature_anomalies": series.unusual_temperatures,
    "temperature_grid": grid.gridded_temperatures,
    "utc_hourly_series": series.on_utc_time_line,
    "wind_rose": places.wind_sectors,
}


def build_report(
    name: str, readers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Build a report with its default settings, reading only the inputs it requires.

    Inputs are resolved by parameter name: ``raw``, ``stored_polls``, ``responses``, ``deliveries``
    and ``watch_list``.
    """
    report = REPORTS[name]
    inputs = [
        p.name
        for p in inspect.signature(report).parameters.values()
        if p.default is p.empty
    ]
    return report(*(readers[input_name]() for input_name in inputs))
