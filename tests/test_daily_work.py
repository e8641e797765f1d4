"""Test that a daily run processes only the requested dates and parallelises work across cores."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from skyledger.functions.variant_types import type_leaves
from skyledger.operators import normalize
from skyledger.operators.normalize import RecordLayout
from skyledger.plans import fetch
from skyledger.plans.generic_load import check_history_records, load_history_generic
from skyledger.plans.history_load import RAW_TABLE, load_history
from skyledger.schemas import EXTENDED_HOURS, HISTORY_RESPONSES, WATCH_LIST
from skyledger.warehouse import checkpoint
from tests.builders import make_df, make_history_body, hour, make_response, values

DAY = date(2024, 4, 11)
NEXT_DAY = date(2024, 4, 12)


@pytest.mark.parametrize("load", [load_history, load_history_generic])
def test_single_partition_input_is_parsed_in_parallel(spark, warehouse, load):
    rows = [
        make_response(i, DAY, make_history_body(hour(temp_c=i))) for i in range(400)
    ]
    target = warehouse.table(RAW_TABLE)
    load(make_df(spark, HISTORY_RESPONSES, rows).coalesce(1), target, NEXT_DAY)
    assert values(target.read(), "temp_c") == list(range(400))
    assert len(target.read().inputFiles()) == min(
        4, spark.sparkContext.defaultParallelism
    )


def test_only_potentially_incompatible_schemas_are_checked_for_violations(
    spark, monkeypatch
):
    def make_documents_df(*overrides):
        rows = [
            make_response(i, DAY, make_history_body(hour(), hour(**fields)))
            for i, fields in enumerate(overrides)
        ]
        return checkpoint(
            check_history_records(make_df(spark, HISTORY_RESPONSES, rows))
        )

    schema = RecordLayout(
        make_documents_df({"calm": 1, "level": 1}), "location"
    ).columns(EXTENDED_HOURS)
    cases = [
        ({"calm": 2.5, "level": None}, None),
        ({"level": "high"}, "unfit_value"),
        ({"level": [1]}, "unfit_value"),
        ({"level": True, "pollen": None}, "new_column"),
        ({"solar": {"odd `key`": 1e300}}, "new_column"),
        ({"": 1.5}, "new_column"),
        ({"alerts": [{"kind": "wind"}]}, "new_column"),
    ]
    incoming_df = make_documents_df(*(overrides for overrides, _ in cases))
    layout = RecordLayout(incoming_df, "location")

    def guarded_type_leaves(schema_col):
        return type_leaves(
            when(schema_col.contains("calm"), raise_error("read")).otherwise(schema_col)
        )

    monkeypatch.setattr(normalize, "type_leaves", guarded_type_leaves)
    actual = values(
        layout.with_objections(incoming_df, schema), "response_id", "objection"
    )
    assert actual == [
        (response_id, violation) for response_id, (_, violation) in enumerate(cases)
    ]


def test_replay_reads_bodies_only_for_requested_dates(spark):
    rows = [make_response(1, DAY, "asked"), make_response(2, NEXT_DAY, "other")]
    guarded_body = when(col("dt") == DAY, col("body")).otherwise(
        raise_error("read in vain")
    )
    archive_df = checkpoint(make_df(spark, HISTORY_RESPONSES, rows)).withColumn(
        "body", guarded_body
    )
    requests_df = fetch.build_history_requests(
        make_df(spark, WATCH_LIST, [(1, "home", True)]), [DAY]
    )
    responses_df = fetch.build_recorded_history_service(archive_df).answer(
        checkpoint(requests_df), 1, 1
    )
    assert values(responses_df, "body") == ["asked"]
