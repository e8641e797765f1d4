from datetime import date
from skyledger.quality import searches
from skyledger.quality.raw_table import split_by_rules
from skyledger.schemas import HISTORY_RESPONSES, RAW_HOURS, WATCH_LIST
from tests.builders import (
    make_df,
    make_history_body,
    make_raw_row,
    make_response,
    values,
)

DAY = date(2024, 4, 11)


def test_every_raw_row_is_either_clean_or_quarantined(spark, warehouse):
    invalid_row = make_raw_row(temp_c=-999.0, temp_f=50.0, cloud=255)
    raw_rows = [make_raw_row(temp_c=60.0, temp_f=140.25), {}, invalid_row, invalid_row]
    clean = warehouse.table("clean.hours")
    quarantine = warehouse.table("quarantine.hours")
    split_by_rules(make_df(spark, RAW_HOURS, raw_rows), clean, quarantine)
    assert clean.schema == RAW_HOURS and values(clean.read(), "temp_c") == [None, 60.0]
    failed_rules = ["cloud", "temp_c", "temp_units"]
    assert (
        values(quarantine.read(), "cloud", "failed_rules") == [(255, failed_rules)] * 2
    )


def test_only_active_searches_with_same_latest_place_are_duplicates(spark):
    watch_list = [
        (1, "off", False),
        (2, "first", True),
        (3, "second", True),
        (4, "moved", True),
    ]
    responses = [
        make_response(n, DAY, make_history_body(), location_id=n) for n in (1, 2, 3, 4)
    ]
    responses.append(
        make_response(5, DAY, make_history_body(name="Westwick"), location_id=4)
    )
    duplicates_df = searches.duplicates(
        make_df(spark, WATCH_LIST, watch_list),
        make_df(spark, HISTORY_RESPONSES, responses),
    )
    assert values(duplicates_df, "q", "covered_by", "searches") == [("second", 2, 2)]
