"""Test streaming jobs with late data, duplicates across batches, failures and replays."""

from datetime import date, datetime, timedelta
from functools import partial
from posixpath import basename, dirname

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.functions.times import from_seconds
from skyledger.queries.statements import build_statement
from skyledger.queries.streams import current_snapshot_stream
from skyledger.schemas import POLLS, WATCH_LIST
from skyledger.sources.dataset import read_table
from skyledger.streaming.air import AirAlertFeed, CountryDustFeed
from skyledger.streaming.conditions import (
    DistinctReadingsFeed,
    LatestConditionsFeed,
    SnapshotFeed,
)
from skyledger.streaming.history import HistoryStarFeed
from skyledger.streaming.replay import replay
from skyledger.streaming.sessions import PollSessionFeed
from skyledger.warehouse import Table
from tests.builders import (
    NOON,
    make_df,
    make_history_body,
    hour,
    make_poll,
    make_poll_body,
    make_response,
    values,
)
from tests.comparing import assert_same_rows, run_sql

NOON_EPOCH = 1_712_836_800
DAY_MINUTES = 24 * 60


def land_and_process(feed, rows: list[dict]) -> None:
    """Append rows to the landing table and run the stream once from its checkpoint."""
    landing = feed.warehouse.table("landing.rows")
    landing.append(make_df(feed.warehouse.spark, feed.landed_columns, rows).coalesce(1))
    feed.catch_up(landing.location)


def inject_failure_after(target, method_name: str, monkeypatch) -> None:
    """Patch a method to fail once after it completes, before the checkpoint is committed."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        monkeypatch.undo()
        original_method(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target, method_name, call_then_fail)


def after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def test_snapshot_stream_stores_each_valid_poll_exactly_once(spark, data_dir):
    stored = current_snapshot_stream(spark, data_dir).toArrow()
    assert_same_rows(
        stored.drop_columns("id"), run_sql(build_statement("flatten_current"), data_dir)
    )
    assert sorted(stored["id"].to_pylist()) == list(range(1, len(stored) + 1))


@pytest.mark.parametrize(
    "name", ["stream_air_alerts", "stream_country_air_windows", "stream_poll_sessions"]
)
def test_duplicate_and_out_of_order_polls_do_not_change_output(
    spark, data_dir, warehouse, name
):
    feed = {
        "stream_air_alerts": AirAlertFeed,
        "stream_country_air_windows": CountryDustFeed,
        "stream_poll_sessions": partial(
            PollSessionFeed, watch_list=read_table(spark, data_dir, "watch_list")
        ),
    }[name](warehouse)
    duplicated_df = read_table(spark, data_dir, "current_responses").selectExpr(
        "*", "explode(array(1, 2))"
    )
    out_of_order_df = duplicated_df.withColumn(
        "arrived_at", from_seconds(F.hash("poll_id", "col").cast("long"))
    )
    result = replay(feed, out_of_order_df, "arrived_at")
    assert_same_rows(result.toArrow(), run_sql(build_statement(name), data_dir))


def test_batch_replay_adds_no_snapshots_and_preserves_ids(warehouse, monkeypatch):
    feed = SnapshotFeed(warehouse)
    inject_failure_after(feed, "process", monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        land_and_process(
            feed,
            [
                make_poll(5, make_poll_body()),
                make_poll(6, make_poll_body()),
                make_poll(7, "{"),
            ],
        )
    land_and_process(
        SnapshotFeed(warehouse),
        [make_poll(1, make_poll_body()), make_poll(6, make_poll_body())],
    )
    assert values(feed.read(), "id", "poll_id") == [(1, 5), (2, 6), (3, 1)]


def test_running_stream_processes_newly_landed_rows(spark, warehouse):
    feed = LatestConditionsFeed(warehouse)
    landing = warehouse.table("landing.rows")
    landing.append(make_df(spark, POLLS, [make_poll(1, make_poll_body(temp_c=1))]))
    query = feed.start(landing.location, every="100 milliseconds")
    try:
        query.processAllAvailable()
        stale_poll = make_poll(
            2, make_poll_body(temp_c=2, last_updated_epoch=NOON_EPOCH - 1)
        )
        landing.append(
            make_df(
                spark,
                POLLS,
                [stale_poll, make_poll(3, make_poll_body({"lat": 1}, temp_c=3))],
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(feed.read(), "temperature_c") == [1, 3]


def test_corrected_reading_is_appended_as_new_row(warehouse):
    feed = DistinctReadingsFeed(warehouse)
    invalid_epoch_body = make_poll_body(temp_c=None, last_updated_epoch=2**62)
    land_and_process(
        feed, [make_poll(1, make_poll_body(temp_c=0)), make_poll(2, invalid_epoch_body)]
    )
    duplicate_body = make_poll_body(temp_c=-0.0)
    corrected_body = make_poll_body(temp_c=2)
    land_and_process(
        feed,
        [
            make_poll(3, duplicate_body),
            make_poll(4, corrected_body),
            make_poll(5, invalid_epoch_body),
        ],
    )
    assert values(feed.read(), "temperature_c") == [None, 0, 2]


def test_pm25_windows_count_each_poll_once_after_mid_batch_failure(
    warehouse, monkeypatch
):
    def make_pm25_poll(poll_id: int, pm2_5: float, offset_seconds: int) -> dict:
        body = make_poll_body(
            air_quality={"pm2_5": pm2_5}, last_updated_epoch=NOON_EPOCH + offset_seconds
        )
        return make_poll(poll_id, body)

    feed = CountryDustFeed(warehouse)
    inject_failure_after(feed.ledger, "append", monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        land_and_process(feed, [make_pm25_poll(2, 10, 0), make_pm25_poll(3, -1, 0)])
    land_and_process(feed, [make_pm25_poll(2, 10, 0), make_pm25_poll(1, 30, -1)])
    assert values(feed.read(), "window_start", "polls", "mean_pm2_5", "max_pm2_5") == [
        (after_noon(-180), 1, 30, 30),
        (after_noon(-120), 2, 20, 30),
        (after_noon(-60), 2, 20, 30),
        (NOON, 1, 10, 10),
    ]


def test_late_polls_split_and_shift_multi_day_alerts(warehouse):
    def make_aqi_poll(day: int, epa_index: int, location_id: int = 1) -> dict:
        body = make_poll_body(air_quality={"us-epa-index": epa_index})
        return make_poll(
            100 * location_id + day, body, day * DAY_MINUTES, location_id=location_id
        )

    feed = AirAlertFeed(warehouse)
    short_alert_polls = [make_aqi_poll(0, 6), make_aqi_poll(1, 1)]
    other_location_polls = [
        make_aqi_poll(2, 4, location_id=2),
        make_aqi_poll(9, 4, location_id=3),
    ]
    long_alert_polls = [
        make_aqi_poll(2, 4),
        make_aqi_poll(3, 3),
        make_aqi_poll(5, 3),
        make_aqi_poll(6, 5),
        make_aqi_poll(8, 2),
    ]
    land_and_process(
        feed, [*short_alert_polls, *long_alert_polls, *other_location_polls]
    )
    land_and_process(
        feed,
        [
            make_aqi_poll(4, 1),
            make_aqi_poll(6, 5),
            make_aqi_poll(7, 3),
            make_aqi_poll(5, 5, location_id=3),
        ],
    )
    assert values(
        feed.read(), "raised_poll_id", "cleared_at", "polls", "worst_index"
    ) == [
        (100, after_noon(DAY_MINUTES), 1, 6),
        (102, after_noon(4 * DAY_MINUTES), 2, 4),
        (106, after_noon(8 * DAY_MINUTES), 2, 5),
        (202, None, 1, 4),
        (305, None, 2, 5),
    ]


def test_late_poll_merges_two_sessions_across_midnight(spark, warehouse):
    feed = PollSessionFeed(warehouse, make_df(spark, WATCH_LIST, [(1, "home")]))
    unlisted_poll = make_poll(8, None, 0, location_id=2)
    failed_poll = make_poll(9, None, 800, http_status=500)
    on_time_polls = [
        make_poll(1, "", 660),
        make_poll(2, "", 690),
        make_poll(4, "", 780),
        make_poll(5, "", 826),
    ]
    land_and_process(feed, [*on_time_polls, unlisted_poll])
    land_and_process(
        feed,
        [
            make_poll(3, "", 735, landed_at=after_noon(766)),
            make_poll(4, "", 780),
            failed_poll,
        ],
    )
    assert values(feed.read()) == [
        (1, "home", after_noon(660), after_noon(780), 4, 1),
        (1, "home", after_noon(826), after_noon(826), 1, 0),
        (2, None, NOON, NOON, 1, 0),
    ]


def test_history_stream_keeps_latest_response_when_out_of_order(warehouse):
    day = date(2024, 4, 11)
    feed = HistoryStarFeed(warehouse)
    land_and_process(
        feed, [make_response(5, day, make_history_body(hour(temp_c=9), hour(temp_c=1)))]
    )
    other_country_body = make_history_body(hour(temp_c=3), country="Southland")
    land_and_process(
        feed,
        [
            make_response(2, day, make_history_body(hour(temp_c=2))),
            make_response(3, day, other_country_body),
        ],
    )
    assert values(feed.read(), "response_id", "temp_c") == [(3, 3), (5, 1)]
    assert values(feed.star.countries.read(), "country") == ["Northland", "Southland"]
    assert values(feed.star.districts.read(), "district_id") == values(
        feed.read(), "district_id"
    )


@pytest.mark.parametrize("kind", [SnapshotFeed, LatestConditionsFeed, AirAlertFeed])
def test_per_batch_listing_and_scan_cost_stays_constant_over_time(
    warehouse, monkeypatch, kind
):
    feed, accessed_paths = kind(warehouse), []
    original_glob = warehouse.files.glob
    original_scan = Table._scan

    def spy_glob(pattern):
        paths = original_glob(pattern)
        accessed_paths.extend(
            path for path in paths if not basename(path).startswith("day=")
        )
        return paths

    def spy_scan(table, folders):
        df = original_scan(table, folders)
        accessed_paths.extend({dirname(file) for file in df.inputFiles()})
        return df

    monkeypatch.setattr(warehouse.files, "glob", spy_glob)
    monkeypatch.setattr(Table, "_scan", spy_scan)
    access_counts = []
    for day in range(5):
        location_overrides = {
            "localtime": f"{after_noon(day * DAY_MINUTES):%Y-%m-%d %H:%M}"
        }
        body = make_poll_body(location_overrides, air_quality={"us-epa-index": 5})
        accessed_paths.clear()
        land_and_process(feed, [make_poll(day, body, day * DAY_MINUTES)])
        access_counts.append(len(accessed_paths))
    assert (
        access_counts[2] == access_counts[3] == access_counts[4]
        and not feed.table.superseded_folders()
    )
    if kind is AirAlertFeed:
        assert values(feed.read(), "raised_poll_id", "cleared_at", "polls") == [
            (0, None, 5)
        ]
