"""Load hourly history with an inferred schema, preserving new fields from the service."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json, when

from skyledger.functions.sql_text import json_path
from skyledger.operators.normalize import RecordLayout, extract_records
from skyledger.plans.history_load import repartition_for_parsing, select_due_responses
from skyledger.plans.loaded_inputs import LoadedInputs
from skyledger.plans.quarantine import get_quarantine_table, sorted_out
from skyledger.schemas import EXTENDED_HOURS
from skyledger.sources.documents import OK
from skyledger.sources.history import HOURS_SECTION, check_history
from skyledger.warehouse import Table, writing_together

GENERIC_TABLE = "raw.weather_daily_all_keys"


def check_history_records(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict``, ``location``, declared ``hours`` and full ``records``."""
    is_ok = col("verdict") == OK
    validated = check_history(responses)
    body = when(is_ok, col("body"))
    extracted = extract_records(validated, body, json_path(HOURS_SECTION.path))
    is_malformed = is_ok & col("records").isNull()
    return extracted.withColumn(
        "verdict", when(is_malformed, "malformed").otherwise(col("verdict"))
    )


def load_history_generic(
    responses: DataFrame,
    target: Table,
    as_of: date,
    separator: str = "_",
    once: bool = False,
) -> None:
    """Backfill or append to ``target``, with one column per hourly leaf field plus the location.

    The first run sets the schema. In later runs, a response that needs a new column is not loaded,
    and its hours are quarantined as ``new_column``. A value incompatible with its column type,
    such as text in a numeric column, is stored as null, and a copy of the response's hours is
    quarantined as ``unfit_value``. With ``once``, previously loaded responses are skipped.
    """
    existing_schema = target.schema if target.exists() else None
    due_responses = select_due_responses(responses, target, as_of, once)
    batch_id = uuid.uuid4().hex
    validated = check_history_records(repartition_for_parsing(due_responses))
    with sorted_out(validated) as (accepted, rejected), writing_together():
        layout = RecordLayout(accepted, "location", separator)
        schema = (
            layout.columns(EXTENDED_HOURS)
            if existing_schema is None
            else existing_schema
        )
        flagged = layout.with_objections(accepted, schema)
        violations = flagged.filter(col("objection").isNotNull()).withColumns(
            {"verdict": col("objection"), "body": to_json("records")}
        )
        loadable = flagged.filter(~col("objection").eqNullSafe("new_column"))

        LoadedInputs(target).record(due_responses, batch_id)
        get_quarantine_table(target, "responses").append(
            rejected.union(violations.select(*rejected.columns))
        )
        target.append(layout.flatten(loadable, schema, declared="hours"), batch_id)
