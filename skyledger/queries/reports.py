"""Reports on weather and air quality."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.reports import air, countries, grid, places, rain, series
from skyledger.sources.dataset import read_table
from skyledger.warehouse import Warehouse


def daily_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily weather summary for each place.

    Dashboards read this instead of the hourly rows. Days loaded twice are deduplicated.
    """
    summary = Warehouse.scratch(spark).table("reports.daily_weather")
    summary.replace(places.summarise_days(read_table(spark, data_dir, "weather_daily")))
    return summary.read()


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each place's wind readings by compass sector.

    ``share`` is the fraction of the place's readings in that sector.
    """
    return places.wind_sectors(read_table(spark, data_dir, "weather_daily"))


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's five nearest neighbours within 50 km.

    Their readings can serve as a fallback when the place's own are missing.
    """
    return places.fallback_places(read_table(spark, data_dir, "weather_daily"))


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures onto a quarter-degree grid from places within 50 km.

    Closer places get higher weights. Grid points with no place in range are omitted.
    """
    return grid.gridded_temperatures(read_table(spark, data_dir, "weather_daily"))


def place_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place to the canonical place in its group of near-duplicates.

    The API changes coordinates and spellings over time, which splits one town's history across
    several places.
    """
    return places.alias_groups(read_table(spark, data_dir, "weather_daily"))


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature by country and month, with subtotals and a grand total.

    As in the fact table, duplicates are kept and a place listed under two countries counts in both.
    """
    return countries.monthly_temperatures(read_table(spark, data_dir, "weather_daily"))


def hottest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's three hottest districts per day.

    Ties are broken by name and coordinates, so the ranking is deterministic.
    """
    return countries.daily_heat_ranking(read_table(spark, data_dir, "weather_daily"))


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each sky condition per country and week.

    Conditions are grouped ignoring case and leading or trailing spaces.
    """
    return countries.weekly_skies(read_table(spark, data_dir, "weather_daily"))


def rain_chance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the API's chance of rain with observed precipitation per country and probability bin.

    The forecast is well calibrated when a bin's observed frequency is near its mean probability.
    """
    return countries.rain_chance_scores(read_table(spark, data_dir, "weather_daily"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of temperature, humidity, pressure and wind per country.

    Approximation avoids sorting a large country in one task. Relative rank error is at most 0.001.
    """
    return countries.measure_quantiles(read_table(spark, data_dir, "weather_daily"))


def utc_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every place's hourly series from local time to UTC.

    The API reports 24 local hours even on daylight saving transitions, so some local times are
    nonexistent or ambiguous. Both cases are flagged.
    """
    return series.on_utc_time_line(read_table(spark, data_dir, "weather_daily"))


def rolling_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour weather aggregates for each hour.

    The window is time-based, so missing hours reduce its row count instead of extending its range.
    """
    return series.trailing_day(read_table(spark, data_dir, "weather_daily"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures that are anomalous for their place and time of day.

    The threshold is over three standard deviations, given at least twelve non-constant readings.
    """
    return series.unusual_temperatures(read_table(spark, data_dir, "weather_daily"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each place's temperatures to a regular hourly series, interpolating short gaps.

    Gaps of up to six hours are filled and flagged. Longer gaps are left unfilled.
    """
    return series.regular_temperatures(read_table(spark, data_dir, "weather_daily"))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's spells of consecutive hours with precipitation.

    A dry, unknown or missing hour ends a spell. Spells can span midnight.
    """
    return rain.wet_spells(read_table(spark, data_dir, "weather_daily"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group precipitation readings into systems connected in space and time.

    A front that passes over many places yields one row with its duration, extent and peak.
    """
    return rain.wet_systems(read_table(spark, data_dir, "weather_daily"))


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily air quality summary for each place.

    Pollutant limits are defined on daily means, so the half-hourly polls must be aggregated.
    """
    summary = Warehouse.scratch(spark).table("reports.daily_air")
    summary.replace(air.summarise_air(read_table(spark, data_dir, "weather_data")))
    return summary.read()


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of unhealthy air quality lasting at least three hours.

    Unhealthy means a US EPA index of 3 or more. A data gap of over two hours ends an episode.
    """
    return air.unhealthy_episodes(read_table(spark, data_dir, "weather_data"))


def air_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each pollutant and weather measure, per country.

    Each country has 24 rows: six pollutants against temperature, humidity, wind and rain.
    """
    return air.weather_correlations(read_table(spark, data_dir, "weather_data"))
