"""Idempotent alternatives to appending, for tables where refetched hours must be deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, size

from skyledger.functions.times import parse_local_timestamp, parse_local_timestamp_sql
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import first_per_key
from skyledger.operators.readings import (
    has_place,
    select_valid_hours,
    select_invalid_hours,
    deduplicate_hours,
)
from skyledger.plans.quarantine import get_quarantine_table, sorted_out
from skyledger.schemas import PLACE
from skyledger.sources.history import check_history, explode_hours
from skyledger.warehouse import (
    DatedTable,
    Table,
    Warehouse,
    checkpoint,
    writing_together,
)

HOURLY_TABLE = "raw.weather_hourly"
LOCAL_DAY = parse_local_timestamp_sql("time")

_PLACE_DAY_KEY = (*PLACE, "dt")


def hourly_table(warehouse: Warehouse, name: str) -> DatedTable:
    """Return a raw hourly table partitioned by local date."""
    return warehouse.dated_table(name, LOCAL_DAY)


def compact_hours(raw: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with the latest row per place and hour, plus a ``copies`` count.

    Rows without a place or a valid time are quarantined.
    """
    with writing_together():
        get_quarantine_table(target, "rows").replace(select_invalid_hours(raw))
        target.replace(deduplicate_hours(select_valid_hours(raw)))


def upsert_hours(
    raw: DataFrame, target: DatedTable, batch_id: str | None = None
) -> None:
    """Upsert raw rows by place and hour, keeping the row from the latest response.

    Only the affected date partitions are read and rewritten. The result does not depend on upsert
    order, and repeating a ``batch_id`` is a no-op. In a table built by :func:`compact_hours`,
    ``copies`` becomes null in the rewritten partitions.
    """
    candidates = select_valid_hours(raw)
    days = []
    if target.exists():
        days = target.days_of(candidates)
        candidates = candidates.unionByName(target.read(days).drop("copies"))
    merged = deduplicate_hours(candidates, by_day=True).drop("copies")
    with writing_together():
        get_quarantine_table(target, "rows").append(select_invalid_hours(raw), batch_id)
        target.without_shuffle().replace_days(merged, days, batch_id)


def upsert_history(
    responses: DataFrame, target: DatedTable, batch_id: str | None = None
) -> None:
    """Upsert valid history responses with :func:`upsert_hours` and quarantine the rest."""
    with sorted_out(check_history(responses)) as (
        accepted,
        rejected,
    ), writing_together():
        get_quarantine_table(target, "responses").append(rejected, batch_id)
        upsert_hours(explode_hours(accepted), target, batch_id)


def reload_days(responses: DataFrame, target: DatedTable) -> None:
    """Replace all rows for each fetched place and day with the hours from its latest response.

    Rows for other places on that day, and days without a response, are left unchanged.
    """
    local_date = parse_local_timestamp("time").cast("date")
    with sorted_out(check_history(responses)) as (accepted, rejected):
        candidates = accepted.withColumns(
            {name: col("location")[name] for name in PLACE}
        ).filter(has_place() & (size("hours") > 0))
        newest_first = [desc("fetched_at"), desc("response_id")]
        latest = first_per_key(candidates, _PLACE_DAY_KEY, newest_first)
        updates = explode_hours(latest, "dt").filter(local_date == col("dt"))

        reload_keys = checkpoint(candidates.select(*_PLACE_DAY_KEY).distinct())
        days = [row.dt for row in reload_keys.select("dt").distinct().collect()]
        existing = target.read(days).withColumn("dt", local_date)
        unchanged = join_lookup(existing, reload_keys, _PLACE_DAY_KEY, "left_anti")
        with writing_together():
            get_quarantine_table(target, "responses").append(rejected)
            target.replace_days(unchanged.unionByName(updates).drop("dt"), days)
