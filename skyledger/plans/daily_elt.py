"""The daily job: fetch and load history, then rebuild the star schema."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.operators.joins import exclude_existing_keys
from skyledger.plans.fetch import (
    MAX_CONCURRENT,
    history_landing,
    build_history_requests,
    land_history,
)
from skyledger.plans.generic_load import load_history_generic
from skyledger.plans.history_load import RAW_TABLE, days_to_load, load_history
from skyledger.plans.star import Star
from skyledger.sources.service import Service
from skyledger.warehouse import Warehouse


def run_daily_job(
    watch_list: DataFrame,
    service: Service,
    warehouse: Warehouse,
    as_of: date,
    all_keys: bool = False,
    max_concurrent: int = MAX_CONCURRENT,
) -> Star:
    """Run the pipeline from watch list to star schema. A rerun retries failed requests."""
    responses = fetch_due_history(watch_list, service, warehouse, as_of, max_concurrent)
    return run_daily_elt(responses, warehouse, as_of, all_keys)


def fetch_due_history(
    watch_list: DataFrame,
    service: Service,
    warehouse: Warehouse,
    as_of: date,
    max_concurrent: int = MAX_CONCURRENT,
) -> DataFrame:
    """Fetch the days that the ``as_of`` run will load and return their landed responses.

    Requests with a landed response are skipped, so a restarted run fetches only what is missing.
    Individual failures are recorded and excluded. If no request to a live service succeeds (e.g.
    an invalid API key), the run fails so the one-time backfill is not spent on an empty table.
    """
    days = days_to_load(as_of, warehouse.table(RAW_TABLE).exists())
    landing = history_landing(warehouse)
    requests = build_history_requests(watch_list, days)
    if landing.responses.exists():
        requests = exclude_existing_keys(
            requests, landing.read(days), ["location_id", "dt"]
        )
    land_history(requests, service, landing, max_concurrent)
    responses = landing.read(days)
    if service.is_live and responses.isEmpty() and not requests.isEmpty():
        raise RuntimeError(
            f"the service answered no request; see {landing.failures.name}"
        )
    return responses


def run_daily_elt(
    responses: DataFrame, warehouse: Warehouse, as_of: date, all_keys: bool = False
) -> Star:
    """Backfill or append to the raw table, then refresh the star schema once the load completes.

    The raw table uses the declared schema or, with ``all_keys``, one column per hourly JSON key.
    A rerun loads only the responses that have landed since the previous run.
    """
    raw_table = warehouse.table(RAW_TABLE)
    load_fn = load_history_generic if all_keys else load_history
    load_fn(responses, raw_table, as_of, once=True)
    star = Star(warehouse)
    star.refresh(raw_table.publish())
    return star
