"""Data quality audits of the landed API responses from the history and current feeds."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    get,
    lit,
    replace,
    size,
    when,
)

from skyledger.functions.json_leaves import extract_json_leaves
from skyledger.plans.quarantine import get_quarantine_table, sorted_out
from skyledger.sources.documents import OK, with_variant_tree
from skyledger.sources.history import check_history
from skyledger.sources.polls import check_snapshots, deduplicate_polls
from skyledger.warehouse import Table, writing_together

# The API's JSON payloads are nested seven levels deep.
_TYPICAL_DEPTH = 7


def audit_history(responses: DataFrame, verdicts_table: Table) -> None:
    """Write each history response's verdict and quarantine rejected responses with their bodies."""
    hour_count = when(col("verdict") == OK, size("hours").cast("bigint"))
    validated = check_history(responses).withColumn("hour_count", hour_count)
    _store_verdicts(
        validated.drop("location", "hours"),
        verdicts_table,
        ["response_id", "location_id", "dt", "verdict", "hour_count"],
    )


def audit_polls(deliveries: DataFrame, verdicts_table: Table) -> None:
    """Validate distinct polls for the snapshot table, write verdicts and quarantine rejects."""
    polls = deliveries.groupBy(*deliveries.columns).agg(count("*").alias("deliveries"))
    _store_verdicts(
        check_snapshots(polls).select(*polls.columns, "verdict"),
        verdicts_table,
        ["poll_id", "location_id", "deliveries", "verdict"],
    )


def key_paths(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen times per feed, JSON key path and type.

    Schema drift (an added, removed or retyped field) shows up as a row with an unusual
    ``first_seen`` or ``last_seen``.
    """
    call_keys = ["feed", "call_id", "called_at"]
    successful = _union_service_calls(responses, deliveries).filter(
        col("http_status") == 200
    )
    leaves = extract_json_leaves(
        with_variant_tree(successful).withColumnRenamed("body", "text"),
        call_keys,
        _TYPICAL_DEPTH,
    )
    # Mark array levels with a placeholder that matches no key, then replace it and its dot with [].
    placeholder = uuid.uuid4().hex
    key_path = replace(
        array_join("path", ".", placeholder), lit(f".{placeholder}"), lit("[]")
    )
    has_object_root = get("path", 0).isNotNull()
    per_document = (
        leaves.filter(has_object_root)
        .groupBy(*call_keys, key_path.alias("key_path"), col("kind").alias("json_kind"))
        .count()
    )
    return per_document.groupBy("feed", "key_path", "json_kind").agg(
        F.sum("count").alias("leaf_count"),
        count("*").alias("document_count"),
        F.min("called_at").alias("first_seen"),
        F.max("called_at").alias("last_seen"),
    )


def call_outcomes(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count API calls by outcome, and searches with no successful call, per feed and UTC day."""
    status = col("http_status")
    outcomes = {
        "calls": lit(True),
        "succeeded": status == 200,
        "throttled": status == 429,
        "unanswered": status.isNull(),
        "failed": ~status.isin(200, 429),
    }
    per_search = (
        _union_service_calls(responses, deliveries)
        .groupBy(
            "feed", col("called_at").cast("date").alias("call_date"), "location_id"
        )
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
    )
    return per_search.groupBy("feed", "call_date").agg(
        *(F.sum(name).alias(name) for name in outcomes),
        count("*").alias("searches"),
        count_if(col("succeeded") == 0).alias("searches_without_success"),
    )


def _union_service_calls(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union both feeds into one row per API call."""
    common_cols = ("location_id", "http_status", "body")
    history = responses.selectExpr(
        "'history' AS feed",
        "response_id AS call_id",
        "fetched_at AS called_at",
        *common_cols,
    )
    current = deduplicate_polls(deliveries).selectExpr(
        "'current'", "poll_id", "polled_at", *common_cols
    )
    return history.union(current)


def _store_verdicts(
    validated: DataFrame, verdicts_table: Table, columns: list[str]
) -> None:
    with sorted_out(validated) as (accepted, rejected), writing_together():
        get_quarantine_table(verdicts_table, "refused").replace(rejected)
        verdicts_table.replace(
            accepted.unionByName(rejected, allowMissingColumns=True).select(*columns)
        )
