import hashlib
from datetime import date

import pytest

from skyledger.plans.daily_elt import run_daily_elt
from skyledger.plans.history_load import RAW_TABLE
from skyledger.plans.loaded_inputs import LoadedInputs
from skyledger.plans.maintenance import compact_table
from skyledger.schemas import HISTORY_RESPONSES, RAW_HOURS
from tests.builders import (
    make_df,
    make_history_body,
    hour,
    make_raw_row,
    make_response,
    values,
)

DAY = date(2024, 4, 11)
RAW_ROWS = [
    make_raw_row("2024-04-11 00:00", temp_c=1.0),
    make_raw_row("2024-04-11 1:00", temp_c=2.0),
    make_raw_row("2024-04-11 1:00", temp_c=2.0),
    make_raw_row("2024-04-11 02:00", temp_c=3.0, name="Border", lat=27.0, lon=-0.0005),
    make_raw_row(
        "2024-04-11 03:00", temp_c=4.0, name="Border", lat=27.0, lon=-0.0005, country=""
    ),
    make_raw_row("2024-04-11 04:00", temp_c=5.0, country=None),
    make_raw_row("2024-04-11 05:00", temp_c=6.0, name="Stateless", country=None),
    make_raw_row("2024-04-11 06:00", temp_c=7.0, lat=None),
    make_raw_row("pending", temp_c=8.0),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("all_keys", [False, True])
def test_daily_elt_loads_each_response_exactly_once_across_reruns(
    spark, warehouse, all_keys
):
    def run(*response_ids: int) -> list[float]:
        rows = [
            make_response(n, DAY, make_history_body(hour(temp_c=n)))
            for n in response_ids
        ]
        star = run_daily_elt(
            make_df(spark, HISTORY_RESPONSES, rows), warehouse, DAY, all_keys
        )
        return values(star.facts.read(), "temp_c")

    warehouse.table(RAW_TABLE).create(RAW_HOURS)
    assert run(1) == [1]
    assert run(1, 2) == [1, 2]
    compact_table(warehouse, RAW_TABLE)
    assert run(1, 2, 3) == [1, 2, 3]


def test_responses_count_as_loaded_only_after_rows_are_committed(spark, warehouse):
    raw_table = warehouse.table(RAW_TABLE)
    responses = [make_response(1, DAY, make_history_body(hour()))]
    raw_table.create(RAW_HOURS)
    LoadedInputs(raw_table).record(
        make_df(spark, HISTORY_RESPONSES, responses), "stopped"
    )
    assert (
        LoadedInputs(raw_table)
        .remaining(make_df(spark, HISTORY_RESPONSES, responses))
        .count()
        == 1
    )


def test_daily_elt_builds_empty_star_schema_without_valid_responses(spark, warehouse):
    responses_df = make_df(
        spark, HISTORY_RESPONSES, [make_response(1, DAY, None, http_status=500)]
    )
    assert (
        run_daily_elt(responses_df, warehouse, date(2024, 4, 12)).facts.read().isEmpty()
    )
