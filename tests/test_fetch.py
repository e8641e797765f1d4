"""Test the HTTP client using a fake transport that logs each call to a temporary directory."""

import io
import itertools
import json
import time
import uuid
from datetime import date, datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from skyledger import cli
from skyledger.plans import fetch
from skyledger.plans.daily_elt import fetch_due_history, run_daily_elt
from skyledger.schemas import WATCH_LIST
from skyledger.sources.service import HttpService
from skyledger.streaming.conditions import LatestConditionsFeed
from tests.builders import make_df, make_history_body, hour, make_poll_body, values

# Dummy key for tests, not a real credential.
API_KEY = "made-up-key"
DAY = date(2024, 4, 11)
AIR_QUALITY_BODY = make_poll_body(air_quality={"pm2_5": 40})


@pytest.fixture
def service(tmp_path):
    """Fake the API: query ``flaky`` fails once, ``refused`` always fails, ``silent`` times out."""
    bodies = {
        "/v1/history.json": make_history_body(hour()),
        "/v1/current.json": AIR_QUALITY_BODY,
    }

    def fake_open_url(url, timeout):
        path = urlsplit(url).path
        params = dict(parse_qsl(urlsplit(url).query))
        is_first_attempt = not any(tmp_path.glob(f"{params['q']}.*"))
        start_time = time.time()
        time.sleep(0.02)
        call = {**params, "started": start_time, "ended": time.time()}
        (tmp_path / f"{params['q']}.{uuid.uuid4().hex}").write_text(json.dumps(call))
        if params["q"] == "silent":
            raise URLError(f"timed out: {url}")
        if params["q"] == "refused" or (params["q"] == "flaky" and is_first_attempt):
            raise HTTPError(url, 503, url, {}, io.BytesIO(url.encode()))
        body = b"\xff" if params["q"] == "binary" else bodies[path].encode()
        return addinfourl(io.BytesIO(body), {}, url, 200)

    return HttpService(
        "https://weather.invalid/v1/",
        API_KEY,
        retry_pause_seconds=0,
        open_url=fake_open_url,
    )


@pytest.fixture
def calls(tmp_path):
    return lambda: [json.loads(file.read_text()) for file in tmp_path.iterdir()]


def create_watch_list_df(spark, *queries: str):
    rows = [
        (index, query, True, True, index == 0 or None)
        for index, query in enumerate(queries)
    ]
    return make_df(
        spark, WATCH_LIST, [*rows, (98, "off", False, False, True), (99, "unset")]
    )


def test_failed_request_is_retried_once_without_affecting_others(
    spark, warehouse, service, calls
):
    landing = fetch.history_landing(warehouse)
    watch_list_df = create_watch_list_df(spark, "A & É=1", "flaky", "refused", "silent")
    fetch.land_history(
        fetch.build_history_requests(watch_list_df, [DAY]), service, landing
    )
    assert values(landing.outcomes(), "q", "attempts", "ok", "http_status") == [
        ("A & É=1", 1, True, 200),
        ("flaky", 2, True, 200),
        ("refused", 2, False, 503),
        ("silent", 2, False, None),
    ]
    assert values(landing.read([DAY]), "body") == [make_history_body(hour())] * 2
    assert [(call["key"], call["dt"]) for call in calls()] == [
        (API_KEY, "2024-04-11")
    ] * 7
    assert API_KEY not in repr(service) + str(landing.outcomes().collect())


def test_requests_respect_concurrency_limit(spark, warehouse, service, calls):
    requests_df = fetch.build_history_requests(
        create_watch_list_df(spark, *map(str, range(60))), [DAY]
    )
    fetch.land_history(
        requests_df, service, fetch.history_landing(warehouse), max_concurrent=3
    )
    events = [
        event
        for call in calls()
        for event in ((call["started"], 1), (call["ended"], -1))
    ]
    assert len(events) == 120
    assert max(itertools.accumulate(delta for _, delta in sorted(events))) <= 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_poll_requests_pair_queries_with_ticks_using_equi_join(
    spark, setting, capsys, broadcast_limit
):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 23, 30),
        datetime(2024, 3, 12),
    ]
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        requests_df = fetch.build_poll_requests(
            create_watch_list_df(spark, "a", "b"),
            fetch.ticks_from_timestamps(spark, timestamps),
        )
        requests_df.explain()
        assert values(requests_df, "q", "tick") == list(
            itertools.product("ab", timestamps)
        )
    plan = capsys.readouterr().out
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_null_tick_produces_no_request(spark):
    ticks_df = make_df(spark, "tick timestamp_ntz", [(None,)])
    assert fetch.build_poll_requests(
        create_watch_list_df(spark, "a"), ticks_df
    ).isEmpty()


def test_landed_polls_get_unique_ids_and_reach_streaming_feed(
    spark, warehouse, service, calls
):
    landing = fetch.poll_landing(warehouse)
    watch_list_df = create_watch_list_df(spark, "air", "plain")
    for minute in (0, 30):
        ticks_df = fetch.ticks_from_timestamps(
            spark, [datetime(2024, 4, 11, 12, minute)]
        )
        fetch.land_polls(
            fetch.build_poll_requests(watch_list_df, ticks_df), service, landing
        )
    assert values(landing.read(), "poll_id") == [1, 2, 3, 4]
    assert {(call["q"], call["aqi"]) for call in calls()} == {
        ("air", "yes"),
        ("plain", "no"),
    }

    feed = LatestConditionsFeed(warehouse)
    feed.catch_up(landing.responses.location)
    assert values(feed.read(), "location_name", "temperature_c") == [("Eastwick", 9.0)]


def test_restarted_daily_job_fetches_each_day_once(spark, warehouse, service, calls):
    for _ in range(2):
        responses_df = fetch_due_history(
            create_watch_list_df(spark, "home"), service, warehouse, DAY
        )
    assert run_daily_elt(responses_df, warehouse, DAY).facts.read().count() == 7
    assert sorted(call["dt"] for call in calls()) == [
        f"2024-04-{day:02}" for day in range(4, 11)
    ]


def test_daily_job_raises_when_all_requests_fail(spark, warehouse, service):
    with pytest.raises(RuntimeError, match="answered no request"):
        fetch_due_history(
            create_watch_list_df(spark, "refused"), service, warehouse, DAY
        )


def test_interrupted_fetch_resumes_after_last_landed_batch(
    spark, warehouse, service, calls, monkeypatch
):
    original_land = fetch._land

    def land_then_interrupt(*args):
        original_land(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(fetch, "REQUESTS_PER_SLICE", 4)
    monkeypatch.setattr(fetch, "_land", land_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        fetch_due_history(create_watch_list_df(spark, "home"), service, warehouse, DAY)
    monkeypatch.undo()
    responses_df = fetch_due_history(
        create_watch_list_df(spark, "home"), service, warehouse, DAY
    )
    assert (
        values(responses_df, "response_id") == list(range(1, 8)) and len(calls()) == 7
    )


def test_non_utf8_body_is_stored_as_base64_data_uri(spark, warehouse, service):
    landing = fetch.history_landing(warehouse)
    fetch.land_history(
        fetch.build_history_requests(create_watch_list_df(spark, "binary"), [DAY]),
        service,
        landing,
    )
    assert values(landing.read(), "body") == [
        "data:application/octet-stream;base64,/w=="
    ]


def test_half_hourly_command_loads_report_source_table(
    spark, warehouse, service, monkeypatch
):
    create_watch_list_df(spark, "air", "plain").write.parquet(
        warehouse.folder("watch_list")
    )
    monkeypatch.setattr(cli.Run, "open_service", lambda _: service)
    warehouse_args = ["--warehouse", warehouse.folder()]
    input_args = [
        "--watch-list",
        warehouse.folder("watch_list"),
        "--service-url",
        service.base_url,
    ]
    cli.main(["half-hourly", *warehouse_args, *input_args])
    assert values(warehouse.table("raw.weather_data").read(), "id", "pm2_5") == [
        (1, 40),
        (2, None),
    ]
    cli.main(["report", *warehouse_args, "--report", "daily_air_quality"])
    assert warehouse.table("reports.daily_air_quality").exists()
