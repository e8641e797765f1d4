"""Load hourly history into the append-only raw table."""

import math
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.plans.loaded_inputs import LoadedInputs
from skyledger.plans.quarantine import get_quarantine_table, sorted_out
from skyledger.plans.targets import Target
from skyledger.sources.history import check_history, explode_hours
from skyledger.warehouse import writing_together

RAW_TABLE = "raw.weather_daily"
BACKFILL_DAYS = 7
# Partition size bounds: large enough to justify a task, small enough for one task to parse.
_MIN_RESPONSES_PER_TASK = 100
_MAX_RESPONSES_PER_TASK = 5_000


def days_before(as_of: date, num_days: int = BACKFILL_DAYS) -> list[date]:
    """Return the ``num_days`` dates before ``as_of``, oldest first."""
    return [as_of - timedelta(days=offset) for offset in range(num_days, 0, -1)]


def days_to_load(as_of: date, target_exists: bool) -> list[date]:
    """Return the week before ``as_of`` for the initial backfill, or just ``as_of`` for later runs.

    The backfill excludes ``as_of`` itself, so loading that day requires a rerun with the same date.
    """
    return [as_of] if target_exists else days_before(as_of)


def select_due_responses(
    responses: DataFrame, target: Target, as_of: date, once: bool = False
) -> DataFrame:
    """Select the responses for this run's load dates. With ``once``, skip those already loaded."""
    days = days_to_load(as_of, target.exists())
    due_responses = responses.filter(col("dt").isin(days))
    return (
        LoadedInputs(target).remaining(due_responses, days) if once else due_responses
    )


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition responses evenly to parallelize parsing across all cores.

    Bodies compress so well that a whole day can fit in one small file, read by a single Spark task.
    """
    count = responses.count()
    cores = responses.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(count / _MAX_RESPONSES_PER_TASK / cores)
    num_partitions = min(tasks_per_core * cores, count // _MIN_RESPONSES_PER_TASK)
    return (
        responses.repartition(num_partitions, "response_id")
        if num_partitions > 1
        else responses
    )


def load_history(
    responses: DataFrame, target: Target, as_of: date, once: bool = False
) -> None:
    """Backfill ``target`` if it is missing, or append ``as_of`` if it exists, even when empty.

    Rows are not deduplicated: a day fetched twice is stored twice. So is a response passed to two
    runs, unless the later run sets ``once``.
    """
    append_history(select_due_responses(responses, target, as_of, once), target)


def append_history(responses: DataFrame, target: Target) -> None:
    """Atomically append the hourly rows of all valid responses and quarantine the rest."""
    validated = check_history(repartition_for_parsing(responses))
    batch_id = uuid.uuid4().hex
    with sorted_out(validated) as (accepted, rejected), writing_together():
        LoadedInputs(target).record(responses, batch_id)
        get_quarantine_table(target, "responses").append(rejected)
        target.append(explode_hours(accepted), batch_id)
