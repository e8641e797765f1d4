"""Test that replaying recorded responses avoids redundant scans of the archive."""

from pyspark.sql.functions import udf

from skyledger.plans import fetch
from skyledger.schemas import POLLS, WATCH_LIST
from skyledger.sources.service import RecordedService
from tests.builders import make_df, make_poll, values


def replay_polls(spark, warehouse, recorded_df, ticks):
    watch_list_df = make_df(spark, WATCH_LIST, [(1, "home", True, True, True)])
    landing = fetch.poll_landing(warehouse)
    requests = fetch.build_poll_requests(watch_list_df, ticks)
    fetch.land_polls(requests, fetch.build_recorded_poll_service(recorded_df), landing)
    return landing


def test_replay_makes_one_pass_per_attempt_regardless_of_request_count(
    spark, warehouse, monkeypatch
):
    original_answer = RecordedService.answer
    attempts = []

    def spy_answer(service, requests, attempt, max_concurrent):
        attempts.append(attempt)
        return original_answer(service, requests, attempt, max_concurrent)

    monkeypatch.setattr(fetch, "REQUESTS_PER_SLICE", 2)
    monkeypatch.setattr(RecordedService, "answer", spy_answer)
    retried_polls = [make_poll(2, None, http_status=503), make_poll(9, "c", minutes=65)]
    recorded_df = make_df(
        spark, POLLS, [make_poll(0, "a"), make_poll(1, "b"), *retried_polls]
    )
    landing = replay_polls(
        spark, warehouse, recorded_df, fetch.ticks_from_column(recorded_df, "polled_at")
    )
    outcomes = values(landing.outcomes(), "poll_id", "body", "attempts")
    assert outcomes == [(1, "a", 1), (2, "b", 1), (3, "c", 2)]
    assert attempts == [1, 2]


def test_recorded_responses_are_read_once_across_attempts(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    failed_poll = make_poll(1, "busy", minutes=0, http_status=503)
    recorded_df = make_df(
        spark, POLLS, [failed_poll, failed_poll, make_poll(2, "a", minutes=5)]
    )
    ticks = fetch.ticks_from_column(recorded_df, "polled_at")
    landing = replay_polls(
        spark, warehouse, recorded_df.withColumn("body", count_reads("body")), ticks
    )
    assert values(landing.outcomes(), "body", "attempts") == [("a", 2)]
    assert read_count.value == 3
