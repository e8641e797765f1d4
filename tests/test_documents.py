"""Test JSON response validation and flattening. Malformed bodies are synthetic test data."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from skyledger.plans.quarantine import get_quarantine_table
from skyledger.quality.responses import audit_polls, key_paths
from skyledger.schemas import HISTORY_RESPONSES, POLLS, RAW_HOURS
from skyledger.sources.history import check_history, explode_hours
from skyledger.sources.polls import check_snapshots, check_weather
from tests.builders import (
    LOCATION,
    make_df,
    make_history_body,
    hour,
    make_poll,
    make_poll_body,
    make_response,
    values,
)

DAY = date(2024, 4, 11)
VALID_BODY = make_history_body(hour())


def make_body_with_days(*days) -> str:
    return json.dumps({"location": LOCATION, "forecast": {"forecastday": list(days)}})


HISTORY_CASES = {
    "plain": (VALID_BODY, "ok"),
    "indented": (
        " \n" + json.dumps(json.loads(VALID_BODY), indent=2, sort_keys=True) + "\n",
        "ok",
    ),
    "escaped key": (VALID_BODY.replace("temp_c", "temp\\u005fc"), "ok"),
    "no hours in the list": (make_history_body(), "ok"),
    "fault in a later day": (
        make_body_with_days({"hour": [hour()]}, {"hour": [hour(temp_c="x")]}, 5),
        "ok",
    ),
    "condition is text": (make_history_body(hour(condition="Fair")), "ok"),
    "unknown key": (make_history_body(hour(Humidity="high")), "ok"),
    "null": (None, "malformed"),
    "empty": ("", "malformed"),
    "page": ("<html></html>", "malformed"),
    "cut off": (VALID_BODY[:-1], "malformed"),
    "text behind": (VALID_BODY + " x", "malformed"),
    "bracket behind": (VALID_BODY + "]}", "malformed"),
    "forged end": (VALID_BODY + ',{"end_of_body":true}]} junk', "malformed"),
    "two objects": (VALID_BODY + VALID_BODY, "malformed"),
    "two with a comma": (f"{VALID_BODY},{VALID_BODY}", "malformed"),
    "in a list": (f"[{VALID_BODY}]", "malformed"),
    "json null": ("null", "malformed"),
    "single quotes": (VALID_BODY.replace('"', "'"), "malformed"),
    "not a number": (make_history_body(hour(temp_c=float("nan"))), "malformed"),
    "error document": ('{"error": {"code": 1}}', "no_location"),
    "location is a list": ('{"location": []}', "no_location"),
    "location in capitals": (VALID_BODY.replace("location", "Location"), "no_location"),
    "no days": (make_body_with_days(), "no_hours"),
    "hours only on day two": (make_body_with_days({}, {"hour": [hour()]}), "no_hours"),
    "hour is an object": (make_body_with_days({"hour": hour()}), "no_hours"),
    "null among hours": (make_body_with_days({"hour": [hour(), None]}), "no_hours"),
    "number among hours": (
        make_body_with_days({"hour": [hour(temp_c="x"), 3]}),
        "no_hours",
    ),
    "quoted number": (make_history_body(hour(), hour(temp_c="10.5")), "wrong_type"),
    "quoted NaN": (make_history_body(hour(temp_c="NaN")), "wrong_type"),
    "empty text": (make_history_body(hour(uv="")), "wrong_type"),
    "boolean": (make_history_body(hour(will_it_rain=True)), "wrong_type"),
    "point in an integer": (make_history_body(hour(humidity=70.0)), "wrong_type"),
    "integer of 65 bits": (make_history_body(hour(cloud=2**63)), "wrong_type"),
    "quoted latitude": (make_history_body(hour(), lat="50.25"), "wrong_type"),
}

POLL_CASES = {
    "plain": (make_poll_body(), "ok"),
    "air quality is text": (make_poll_body(air_quality="none"), "ok"),
    "longest texts": (
        make_poll_body({"name": "\U0001f327" * 255}, wind_dir="N" * 50),
        "ok",
    ),
    "no current": (json.dumps({"location": LOCATION}), "no_current"),
    "fractional index": (
        make_poll_body(air_quality={"us-epa-index": 1.5}),
        "wrong_type",
    ),
    "quoted code": (
        make_poll_body(condition={"code": "7"}, last_updated=None),
        "wrong_type",
    ),
    "null time": (make_poll_body({"localtime": None}), "bad_time"),
    "impossible time": (
        make_poll_body(last_updated="2024-04-31 10:00", wind_dir="N" * 51),
        "bad_time",
    ),
    "long direction": (make_poll_body(wind_dir="N" * 50 + " "), "too_long"),
    "long condition": (make_poll_body(condition={"text": "x" * 256}), "too_long"),
}


@pytest.fixture(scope="module")
def checked(spark):
    rows = [
        make_response(i, DAY, body)
        for i, (body, _) in enumerate(HISTORY_CASES.values())
    ]
    return check_history(make_df(spark, HISTORY_RESPONSES, rows))


@pytest.fixture(scope="module")
def polls(spark):
    return make_df(
        spark,
        POLLS,
        [make_poll(i, body) for i, (body, _) in enumerate(POLL_CASES.values())],
    )


def collect_by_case(cases: dict, df, id_col: str, *value_cols: str) -> dict:
    by_case = {
        list(cases)[index]: fields for index, *fields in values(df, id_col, *value_cols)
    }
    return (
        by_case
        if len(value_cols) > 1
        else {case: value for case, [value] in by_case.items()}
    )


def test_history_verdicts(checked):
    expected = {case: verdict for case, (_, verdict) in HISTORY_CASES.items()}
    assert collect_by_case(HISTORY_CASES, checked, "response_id", "verdict") == expected


def test_http_status_takes_precedence_over_body(spark):
    rows = [
        make_response(1, DAY, VALID_BODY, http_status=None),
        make_response(2, DAY, VALID_BODY, http_status=503),
    ]
    validated_df = check_history(make_df(spark, HISTORY_RESPONSES, rows))
    verdicts = values(validated_df, "response_id", "verdict")
    assert verdicts == [(1, "no_answer"), (2, "http_error")]


def test_explode_hours_skips_invalid_responses_and_preserves_valid_values(checked):
    hours_df = explode_hours(checked, "response_id")
    complete_row = [50.25, 10.5, 70, "Fair", None]
    assert hours_df.drop("response_id").schema == RAW_HOURS
    assert collect_by_case(
        HISTORY_CASES,
        hours_df,
        "response_id",
        "lat",
        "temp_c",
        "humidity",
        "condition_text",
        "uv",
    ) == {
        "plain": complete_row,
        "indented": complete_row,
        "escaped key": complete_row,
        "fault in a later day": complete_row,
        "condition is text": [50.25, 10.5, 70, None, None],
        "unknown key": complete_row,
    }


def test_poll_verdicts(polls):
    expected = {case: verdict for case, (_, verdict) in POLL_CASES.items()}
    assert (
        collect_by_case(POLL_CASES, check_snapshots(polls), "poll_id", "verdict")
        == expected
    )


def test_check_weather_ignores_air_quality_and_timestamp_strings(polls):
    validated_df = check_weather(polls, lit("Asia/Kolkata"))
    actual = collect_by_case(
        POLL_CASES, validated_df, "poll_id", "verdict", "last_updated"
    )
    for case in ("fractional index", "null time", "impossible time", "long condition"):
        assert actual[case] == ["ok", datetime(2024, 4, 11, 17, 30)]


def test_rejected_poll_is_quarantined_once_with_its_body(spark, warehouse):
    verdicts_table = warehouse.table("quality.verdicts")
    audit_polls(
        make_df(
            spark,
            POLLS,
            [make_poll(1, make_poll_body()), make_poll(2, " {"), make_poll(2, " {")],
        ),
        verdicts_table,
    )
    assert values(verdicts_table.read()) == [(1, 1, 1, "ok"), (2, 1, 2, "malformed")]
    rejected_df = get_quarantine_table(verdicts_table, "refused").read()
    assert values(rejected_df, "poll_id", "verdict", "body") == [(2, "malformed", " {")]


def test_key_paths_traverses_nested_json_and_counts_distinct_documents(spark):
    bodies = [
        '{"a": [[1, 2.5], [], {"b": null}], "c": {}, "d.e": true, "d": {"e": false}}'
    ]
    bodies += ['{"a": [[7]], "\\u0041": "x"}', '{"a": NaN}', "[1]", '{"a": 1} x', None]
    responses_df = make_df(
        spark,
        HISTORY_RESPONSES,
        [make_response(i, DAY, body) for i, body in enumerate(bodies)],
    )
    poll_rows = [
        make_poll(1, '{"a": 1}'),
        make_poll(1, '{"a": 1}'),
        make_poll(2, '{"z": 1}', http_status=500),
    ]
    paths_df = key_paths(responses_df, make_df(spark, POLLS, poll_rows))
    assert values(
        paths_df, "feed", "key_path", "json_kind", "leaf_count", "document_count"
    ) == [
        ("current", "a", "number", 1, 1),
        ("history", "A", "string", 1, 1),
        ("history", "a[].b", "null", 1, 1),
        ("history", "a[][]", "number", 3, 2),
        ("history", "d.e", "boolean", 2, 1),
    ]


def test_key_paths_handles_deep_nesting_and_skips_malformed_json(spark):
    def make_nested_json(
        depth: int, innermost: str = '[1, [], "]", {"b": null}, 2e3]'
    ) -> str:
        return '{"a": ' * depth + innermost + "}" * depth

    depths = [5, 6, 990, 1500]
    malformed = [
        make_nested_json(1500)[:-1],
        make_nested_json(1500) + "}",
        make_nested_json(1500) + " 1",
    ]
    malformed += [
        make_nested_json(20, innermost)
        for innermost in ("NaN", "[[] []]", "-[]", "[1}", "{[]: 1}")
    ]
    rows = [
        make_response(i, DAY, body)
        for i, body in enumerate([*map(make_nested_json, depths), *malformed])
    ]
    paths_df = key_paths(
        make_df(spark, HISTORY_RESPONSES, rows), make_df(spark, POLLS, [])
    )
    leaves = [("[]", "number", 2), ("[]", "string", 1), ("[].b", "null", 1)]
    assert values(paths_df, "key_path", "json_kind", "leaf_count") == sorted(
        (".".join("a" * depth) + suffix, kind, count)
        for depth in depths
        for suffix, kind, count in leaves
    )
