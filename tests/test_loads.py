import functools
from datetime import date, timedelta

import pytest

from skyledger.plans import corrections
from skyledger.plans.backfill import Backfill
from skyledger.plans.generic_load import load_history_generic
from skyledger.plans.history_load import load_history
from skyledger.plans.quarantine import get_quarantine_table
from skyledger.queries.documents import normalize_records, unnest_hourly
from skyledger.queries.loads import history_load_generic
from skyledger.schemas import HISTORY_RESPONSES, LOCATION, POLLS, RAW_HOURS, SNAPSHOTS
from tests.builders import (
    with_failing_column,
    make_df,
    make_history_body,
    hour,
    make_raw_row,
    make_response,
    values,
    write_dataset,
)
from tests.comparing import assert_same_rows

DAY = date(2024, 4, 11)
NEXT_DAY = date(2024, 4, 12)


@pytest.fixture
def target(warehouse):
    return warehouse.table("raw.target")


@pytest.fixture
def fetched(spark):
    """Return a factory that builds one day's responses from bodies given in fetch order."""

    def build(day: date, *bodies: str):
        rows = [
            make_response(response_id, day, body)
            for response_id, body in enumerate(bodies)
        ]
        return make_df(spark, HISTORY_RESPONSES, rows)

    return build


@pytest.fixture
def ten_days(spark):
    """Return ten daily responses ending on NEXT_DAY, plus one malformed response.

    Each valid response has one hourly reading whose temperature is the day of the month.
    """
    days = [NEXT_DAY - timedelta(days=offset) for offset in range(10)]
    rows = [
        make_response(day.day, day, make_history_body(hour(temp_c=day.day)))
        for day in days
    ]
    return make_df(
        spark, HISTORY_RESPONSES, [*rows, make_response(99, NEXT_DAY, "<html>")]
    )


def test_initial_load_backfills_a_week_and_incremental_loads_append_one_day(
    ten_days, target
):
    for as_of in (DAY, NEXT_DAY, NEXT_DAY):
        load_history(ten_days, target, as_of)
    assert values(target.read(), "temp_c") == [4, 5, 6, 7, 8, 9, 10, 12, 12]
    quarantined_df = get_quarantine_table(target, "responses").read()
    assert set(values(quarantined_df, "response_id", "verdict", "body")) == {
        (99, "malformed", "<html>")
    }


def test_load_is_idempotent_with_once_flag(ten_days, target):
    target.create(RAW_HOURS)
    for _ in range(2):
        load_history(ten_days, target, DAY, once=True)
    assert values(target.read(), "temp_c") == [11]


def test_failed_backfill_does_not_create_table(ten_days, target):
    with pytest.raises(Exception, match="stopped"):
        load_history(with_failing_column(ten_days, "body"), target, DAY)
    assert not target.exists()


def test_generic_load_infers_schema(fetched, target):
    first = hour(
        solar={"direct": 1}, flags=[], region="overwritten", note=None, mixed=1
    )
    second = hour(
        solar={"direct": 1.5, "deep": {"er": True}}, flags=["a"], mixed={"part": "x"}
    )
    responses_df = fetched(DAY, make_history_body(first, second), make_history_body())
    load_history_generic(responses_df, target, NEXT_DAY)
    inferred_cols = (
        "solar_direct",
        "solar_deep_er",
        "flags",
        "region",
        "note",
        "mixed",
        "mixed_part",
    )
    assert values(target.read(), *inferred_cols) == [
        (1.0, None, [], "Lowlands", None, 1, None),
        (1.5, True, ["a"], "Lowlands", None, None, "x"),
    ]
    default_cols = ("time", "temp_c", "humidity", "condition_text")
    assert set(target.schema.names) == {*inferred_cols, *default_cols, *LOCATION.names}


def test_incremental_generic_load_quarantines_only_schema_mismatches(fetched, target):
    load_history_generic(
        fetched(DAY, make_history_body(hour(temp_c=1, odd=0))), target, NEXT_DAY, "."
    )
    bodies = [
        make_history_body(
            hour(temp_c=2.5, odd=None), {"region": "overwritten", "temp_c": 3}
        ),
        make_history_body(hour(), hour(pollen=3)),
        make_history_body(hour(temp_c=4, odd=12.5)),
        make_history_body(hour(temp_c=5, odd="7")),
    ]
    load_history_generic(fetched(NEXT_DAY, *bodies), target, NEXT_DAY, ".")
    assert values(target.read(), "temp_c", "`condition.text`", "odd") == [
        (1.0, "Fair", 0.0),
        (2.5, "Fair", None),
        (3.0, None, None),
        (4.0, "Fair", 12.5),
        (5.0, "Fair", None),
    ]
    quarantined_df = get_quarantine_table(target, "responses").read()
    assert values(quarantined_df, "response_id", "verdict") == [
        (1, "new_column"),
        (3, "unfit_value"),
    ]


@pytest.mark.parametrize(
    ("sent", "shown"),
    [
        ([None], [None]),
        (["plain"], [None]),
        (["plain", ["a"], None], [None, None, ["a"]]),
    ],
)
def test_array_column_preserves_arrays_and_nulls_other_values(
    spark, tmp_path, sent, shown
):
    rows = [
        make_response(n, DAY, make_history_body(hour(flags=flags)))
        for n, flags in enumerate(sent)
    ]
    loaded_df = history_load_generic(
        spark, write_dataset(tmp_path, history_responses=rows)
    )
    assert values(loaded_df, "flags") == shown


def test_preserves_later_arrays_when_initial_load_has_only_strings(spark, tmp_path):
    flags_by_day = {DAY: "plain", date(2024, 4, 15): ["a", "b"]}
    rows = [
        make_response(day.day, day, make_history_body(hour(flags=flags)))
        for day, flags in flags_by_day.items()
    ]
    loaded_df = history_load_generic(
        spark, write_dataset(tmp_path, history_responses=rows)
    )
    assert values(loaded_df, "flags") == [None, ["a", "b"]]


def test_keys_differing_only_in_case_map_to_separate_columns(fetched, target):
    for day, base_uv in ((DAY, 1), (NEXT_DAY, 3)):
        bodies = make_history_body(hour(UV=base_uv)), make_history_body(
            hour(uv=base_uv + 1)
        )
        load_history_generic(fetched(day, *bodies), target, NEXT_DAY)
    assert values(target.read(), "uv", "UV_") == [
        (None, 1),
        (None, 3),
        (2, None),
        (4, None),
    ]


def test_generic_load_handles_special_characters_in_keys(fetched, target):
    keys = ["a`b", "x: VOID>, y", "dot.ted", "é \n", "OBJECT", "7"]
    body = make_history_body(
        hour(**dict.fromkeys(keys, 1), below=dict.fromkeys(keys, [True]))
    )
    load_history_generic(fetched(DAY, body), target, NEXT_DAY)
    row = target.read().first()
    assert [(row[key], row[f"below_{key}"]) for key in keys] == [(1, [True])] * len(
        keys
    )


def test_generic_load_flattens_wide_and_deeply_nested_records(fetched, target):
    wide_record = hour(**{f"key{i}": i for i in range(2001)})
    nested_record = hour(
        deep=functools.reduce(lambda acc, _: {"er": acc}, range(300), "bottom")
    )
    load_history_generic(
        fetched(DAY, make_history_body(wide_record), make_history_body(nested_record)),
        target,
        NEXT_DAY,
    )
    stored = values(target.read(), "key2000", "deep" + "_er" * 300)
    assert stored == [(None, "bottom"), (2000, None)]


def test_generic_load_raises_on_column_name_collision(fetched, target):
    with pytest.raises(ValueError, match="both need column condition_text"):
        load_history_generic(
            fetched(DAY, make_history_body(hour(condition_text="x"))), target, NEXT_DAY
        )
    assert not target.exists()


def test_generic_flattening_matches_explicit_schema_flattening(spark, data_dir):
    generic_df = normalize_records(spark, data_dir).selectExpr(*RAW_HOURS.names)
    assert_same_rows(generic_df.toArrow(), unnest_hourly(spark, data_dir).toArrow())


def test_interrupted_backfill_resumes_without_duplicates(
    ten_days, warehouse, monkeypatch
):
    interrupted = Backfill(ten_days, warehouse)
    original_mark_finished = interrupted.mark_finished

    def interrupt_second_step(days):
        if DAY in days:
            raise KeyboardInterrupt
        original_mark_finished(days)

    monkeypatch.setattr(interrupted, "mark_finished", interrupt_second_step)
    with pytest.raises(KeyboardInterrupt):
        interrupted.run(days_per_step=8)

    restarted = Backfill(ten_days, warehouse)
    assert restarted.pending_days() == [DAY, NEXT_DAY]
    restarted.run()
    assert restarted.pending_days() == []
    assert values(restarted.hours.read(), "temp_c") == list(range(3, 13))


def test_backfill_lists_requests_without_valid_response(fetched, warehouse):
    backfill = Backfill(fetched(DAY, "", "{}"), warehouse)
    backfill.run()
    assert values(backfill.unanswered_requests()) == [(1, DAY, "no_location")]


def test_reload_overwrites_only_fetched_place_and_day(spark, warehouse, fetched):
    preserved_rows = [
        make_raw_row(name="Westwick", temp_c=1.0),
        make_raw_row("2024-04-10 00:00", temp_c=2.0),
    ]
    preserved_rows += [
        make_raw_row("pending", temp_c=3.0),
        make_raw_row(lat=None, temp_c=4.0),
    ]
    table = corrections.hourly_table(warehouse, "raw.hours")
    table.replace(
        make_df(
            spark,
            RAW_HOURS,
            [*preserved_rows, make_raw_row(), make_raw_row("2024-04-11 5:00")],
        )
    )
    untouched_files = table.read([date(2024, 4, 10), None]).inputFiles()
    latest_body = make_history_body(
        hour(temp_c=5), hour(temp_c=5), hour("2024-04-10 00:00")
    )
    for _ in range(2):
        corrections.reload_days(
            fetched(DAY, make_history_body(hour()), latest_body, make_history_body()),
            table,
        )
        assert values(table.read(), "temp_c") == [1, 2, 3, 4, 5, 5]
    assert set(untouched_files) <= set(table.read().inputFiles())


def test_compaction_counts_duplicates_and_quarantines_invalid_rows(spark, target):
    raw_rows = [
        make_raw_row(),
        make_raw_row("2024-4-11 0:0"),
        make_raw_row(None),
        make_raw_row(None, tz_id=None),
    ]
    corrections.compact_hours(make_df(spark, RAW_HOURS, raw_rows), target)
    assert values(target.read(), "copies") == [2]
    assert values(get_quarantine_table(target, "rows").read(), "reason") == [
        "bad_time",
        "no_place",
    ]


def test_upsert_keeps_latest_response_regardless_of_arrival_order(warehouse, fetched):
    table = corrections.hourly_table(warehouse, "raw.hours")
    newer_df = fetched(
        DAY, make_history_body(hour(temp_c=None), hour("pending"), localtime_epoch=2)
    )
    older_df = fetched(
        DAY, make_history_body(hour(), hour("2024-04-11 01:00"), localtime_epoch=1)
    )
    for responses_df, batch_id in (
        (newer_df, "newer"),
        (older_df, "older"),
        (newer_df, "newer"),
    ):
        corrections.upsert_history(responses_df, table, batch_id)
    assert values(table.read(), "localtime_epoch", "temp_c") == [(1, 10.5), (2, None)]
    quarantined_df = get_quarantine_table(table, "rows").read()
    assert values(quarantined_df, "time", "reason") == [("pending", "bad_time")]
