"""The half-hourly job: poll the watch list and store the snapshots for reporting."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.operators.joins import exclude_existing_keys
from skyledger.plans.fetch import (
    MAX_CONCURRENT,
    land_polls,
    poll_landing,
    build_poll_requests,
)
from skyledger.plans.loaded_inputs import LoadedInputs
from skyledger.plans.snapshot_load import insert_snapshots
from skyledger.plans.targets import Target
from skyledger.schemas import DECLARED_SNAPSHOTS, POLLS
from skyledger.sources.polls import AIR_COLUMNS, check_snapshots
from skyledger.sources.service import Service

_REQUEST_KEY = ("tick", "location_id")


def run_half_hourly_job(
    watch_list: DataFrame,
    service: Service,
    target: Target,
    ticks: DataFrame,
    max_concurrent: int = MAX_CONCURRENT,
) -> None:
    """Fetch every polled watch list entry at each ``tick`` and insert valid polls atomically.

    IDs continue in tick and location order. Air quality is stored only for entries that request
    it. No request is repeated and no poll is inserted twice, so rerunning a tick only completes
    the work left by an interrupted run.
    """
    target.create(DECLARED_SNAPSHOTS)
    landing = poll_landing(target.warehouse)
    requests = build_poll_requests(watch_list, ticks)
    days = landing.responses.days_of(ticks)
    if landing.responses.exists():
        requests = exclude_existing_keys(requests, landing.outcomes(days), _REQUEST_KEY)
    land_polls(requests, service, landing, max_concurrent)

    load_log = LoadedInputs(target, "poll_id", "tick")
    batch_id = uuid.uuid4().hex
    polls = load_log.remaining(landing.responses.read(days), days).select(
        *POLLS.names, "tick", "aqi"
    )
    air_quality = {name: when(col("aqi") == "yes", col(name)) for name in AIR_COLUMNS}
    load_log.record(polls, batch_id)
    insert_snapshots(
        check_snapshots(polls).withColumns(air_quality), target, _REQUEST_KEY, batch_id
    )
