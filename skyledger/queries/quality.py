"""Data quality audits of the landed responses and raw tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.quarantine import get_quarantine_table
from skyledger.quality import (
    clocks,
    coverage,
    neighbours,
    raw_table,
    responses,
    searches,
)
from skyledger.schemas import PLACE
from skyledger.sources.dataset import read_table
from skyledger.sources.history import check_history, explode_hours
from skyledger.warehouse import Warehouse


def history_response_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for each history response.

    Rejected responses are also quarantined with their bodies for debugging.
    """
    verdicts_table = Warehouse.scratch(spark).table("quality.history_verdicts")
    responses.audit_history(
        read_table(spark, data_dir, "history_responses"), verdicts_table
    )
    return verdicts_table.read()


def poll_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each poll against the snapshot table's constraints and return its verdict.

    Besides a valid response, a poll needs two valid timestamps and strings within declared lengths.
    """
    verdicts_table = Warehouse.scratch(spark).table("quality.poll_verdicts")
    responses.audit_polls(
        read_table(spark, data_dir, "current_responses"), verdicts_table
    )
    return verdicts_table.read()


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON key path and value type the API has sent, and when it was seen.

    Loads with an explicit schema ignore unknown keys, so schema drift shows up here first.
    """
    return responses.key_paths(
        read_table(spark, data_dir, "history_responses"),
        read_table(spark, data_dir, "current_responses"),
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls by outcome for each feed and day.

    Distinguishes throttling from outages and counts searches with no successful response.
    """
    return responses.call_outcomes(
        read_table(spark, data_dir, "history_responses"),
        read_table(spark, data_dir, "current_responses"),
    )


def redundant_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active searches that resolve to a place already covered by another search."""
    return searches.duplicates(
        read_table(spark, data_dir, "watch_list"),
        read_table(spark, data_dir, "history_responses"),
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far each watched search's last valid response lags its feed's latest call."""
    return searches.freshness(
        read_table(spark, data_dir, "watch_list"),
        read_table(spark, data_dir, "history_responses"),
        read_table(spark, data_dir, "current_responses"),
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's raw rows against the star schema's district join.

    The join silently drops rows without a place and duplicates rows whose place is listed under
    two countries, so checking the fact count alone is not enough.
    """
    return raw_table.reconcile_star(read_table(spark, data_dir, "weather_daily"))


def measurement_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw rows with the validation rules they failed.

    The rules detect impossible values and inconsistent unit pairs. Passing rows are written to a
    clean table.
    """
    clean_table = Warehouse.scratch(spark).table("clean.hours")
    quarantine = get_quarantine_table(clean_table, "rows")
    raw_table.split_by_rules(
        read_table(spark, data_dir, "weather_daily"), clean_table, quarantine
    )
    return quarantine.read().select(*PLACE, "localtime_epoch", "time", "failed_rules")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, ranges and string lengths of every raw column.

    Sentinel values such as -999 and oversized strings show up in the minimums and maximums.
    """
    return raw_table.profile_columns(read_table(spark, data_dir, "weather_daily"))


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored or newly fetched hours whose temperature the API revised.

    This indicates how reliable the values from a first fetch are.
    """
    fetched = explode_hours(
        check_history(read_table(spark, data_dir, "history_responses"))
    )
    stored = read_table(spark, data_dir, "weather_daily")
    return raw_table.revised_temperatures(stored.unionByName(fetched))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures that are outliers relative to the nearest places.

    This catches incorrect values that are plausible in isolation and so pass range checks.
    """
    return neighbours.temperature_outliers(read_table(spark, data_dir, "weather_daily"))


def missing_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing days and hours to refetch for each place."""
    return coverage.incomplete_days(read_table(spark, data_dir, "weather_daily"))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive half-hour intervals in which a place has no snapshot.

    Each row is one gap in the snapshot table, regardless of cause.
    """
    return coverage.missed_ticks(read_table(spark, data_dir, "weather_data"))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct places and place-hours per day, month and overall from daily sketches.

    Distinct counts are not additive across days, but the stored sketches can be merged without
    rescanning the raw table.
    """
    sketches = Warehouse.scratch(spark).table("quality.coverage_sketches")
    sketches.replace(
        coverage.build_daily_sketches(read_table(spark, data_dir, "weather_daily"))
    )
    return coverage.estimate_coverage_counts(sketches.read())


def local_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose local timestamps do not match their epochs.

    A whole-hour offset suggests a timestamp written in UTC or without daylight saving time.
    """
    return clocks.clock_mismatches(read_table(spark, data_dir, "weather_data"))


def snapshot_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the latest hourly history record for its place.

    Both feeds describe the same weather, so a large difference suggests an error in one of them.
    """
    return clocks.compare_feeds(
        read_table(spark, data_dir, "weather_data"),
        read_table(spark, data_dir, "weather_daily"),
    )
