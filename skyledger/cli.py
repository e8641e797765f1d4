"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Secrets are read from environment variables to keep them out of process lists and the Spark config.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.plans import corrections, csv_loads, daily_elt, database_loads, fetch
from skyledger.plans.backfill import BACKFILL_TABLE, Backfill
from skyledger.plans.district_history import VERSIONS_TABLE, build_place_versions
from skyledger.plans.generic_load import GENERIC_TABLE, load_history_generic
from skyledger.plans.half_hourly import run_half_hourly_job
from skyledger.plans.history_load import RAW_TABLE, days_to_load, load_history
from skyledger.plans.maintenance import compact_table
from skyledger.plans.snapshot_load import (
    SNAPSHOT_TABLE,
    WEATHER_TABLE,
    load_snapshots,
    load_weather,
)
from skyledger.plans.star import STAR_SCHEMA, Star
from skyledger.plans.targets import DatabaseTarget, Target
from skyledger.queries.lookup import find_query
from skyledger.reporting import REPORTS, build_report
from skyledger.session import build_session
from skyledger.sources.database import Database
from skyledger.sources.service import HttpService
from skyledger.streaming import air, conditions, history, sessions
from skyledger.warehouse import Warehouse

SERVICE_KEY_VARIABLE = "WEATHER_SERVICE_KEY"
DATABASE_VARIABLES = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}

_STREAMING_JOBS = {
    "snapshots": conditions.SnapshotFeed,
    "distinct-readings": conditions.DistinctReadingsFeed,
    "latest-conditions": conditions.LatestConditionsFeed,
    "country-dust": air.CountryDustFeed,
    "air-alerts": air.AirAlertFeed,
    "poll-sessions": sessions.PollSessionFeed,
    "history-star": history.HistoryStarFeed,
}

_OPTIONS = {
    "all_keys": {
        "action": "store_true",
        "help": "give the raw table a column for every key",
    },
    "as_of": {"type": date.fromisoformat, "help": "the run's date, as YYYY-MM-DD"},
    "connections": {"type": int, "help": "most database connections at a time"},
    "data_dir": {"help": "folder with one Parquet table per input"},
    "database_table": {"help": "table in the database"},
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "local days, as YYYY-MM-DD",
    },
    "every": {
        "help": "keep running at this interval, such as '30 minutes', instead of once"
    },
    "feed": {"choices": _STREAMING_JOBS},
    "folder": {"help": "folder of CSV files"},
    "jdbc_url": {"help": "address of the database"},
    "max_concurrent": {"type": int, "help": "most requests in flight"},
    "name": {
        "type": find_query,
        "dest": "query",
        "help": "a function of skyledger.queries",
    },
    "output": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
    "report": {"choices": REPORTS},
    "responses": {
        "help": "Parquet files of responses to use instead of the landed ones"
    },
    "schema": {"help": "schema of the star's tables"},
    "separator": {"help": "joins nested keys into column names"},
    "service_url": {"help": "address of the weather service"},
    "snapshots": {"help": "table of stored polls to read, as schema.table"},
    "source": {"help": "raw table to read, as schema.table"},
    "table": {"help": "warehouse table, as schema.table"},
    "tables": {"nargs": "+", "help": "warehouse tables, as schema.table"},
    "warehouse": {"help": "root folder of the warehouse"},
    "watch_list": {"help": "Parquet files of the watch list"},
    "zone": {"help": "time zone in which the clocks are shown"},
}

_FETCH_DEFAULTS = {"max_concurrent": fetch.MAX_CONCURRENT}
_JDBC_SINK_DEFAULTS = {"jdbc_url": None, "database_table": None, "connections": 8}

_COMMANDS: list[tuple[Callable, Sequence[str], dict]] = []


class Run(argparse.Namespace):
    """Parsed command options, with helpers to open the resources they refer to."""

    spark: SparkSession

    def open_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    def open_service(self) -> HttpService:
        if not os.environ.get(SERVICE_KEY_VARIABLE):
            raise SystemExit(f"set {SERVICE_KEY_VARIABLE} to the weather service's key")
        return HttpService(self.service_url, os.environ[SERVICE_KEY_VARIABLE])

    def open_database(self) -> Database:
        credentials = {
            key: os.environ[var]
            for key, var in DATABASE_VARIABLES.items()
            if var in os.environ
        }
        return Database(self.spark, self.jdbc_url, credentials, self.connections)

    def open_target(self) -> Target:
        """Return the JDBC target table if one is configured, otherwise the warehouse table."""
        if bool(self.jdbc_url) != bool(self.database_table):
            raise SystemExit("--jdbc-url and --database-table go together")
        if self.jdbc_url:
            return DatabaseTarget(
                self.open_database(), self.database_table, self.open_warehouse()
            )
        return self.open_warehouse().table(self.table)

    def current_tick(self) -> DataFrame:
        return fetch.ticks_from_timestamps(
            self.spark, [datetime.now(UTC).replace(tzinfo=None)]
        )

    def read_watch_list(self) -> DataFrame:
        if not self.watch_list:
            raise SystemExit("this needs --watch-list")
        return self.spark.read.schema(schemas.WATCH_LIST).parquet(self.watch_list)

    def read_history(self, days: Sequence[date] | None) -> DataFrame:
        if not self.responses:
            return fetch.history_landing(self.open_warehouse()).read(days)
        responses = self.spark.read.schema(schemas.HISTORY_RESPONSES).parquet(
            self.responses
        )
        return responses if days is None else responses.filter(responses.dt.isin(days))


def command(*required: str, **defaults) -> Callable:
    """Register a function as a subcommand named after it, with required options and defaults."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, required, defaults))
        return handler

    return register


@command(
    "warehouse", "as_of", "watch_list", "service_url", all_keys=False, **_FETCH_DEFAULTS
)
def _daily(run: Run) -> None:
    """Fetch and load the history due for this run, then rebuild the star schema."""
    inputs = run.read_watch_list(), run.open_service(), run.open_warehouse()
    daily_elt.run_daily_job(*inputs, run.as_of, run.all_keys, run.max_concurrent)


@command(
    "warehouse",
    "watch_list",
    "service_url",
    table=SNAPSHOT_TABLE,
    **_FETCH_DEFAULTS,
    **_JDBC_SINK_DEFAULTS,
)
def _half_hourly(run: Run) -> None:
    """Poll current conditions and insert them into the snapshot table."""
    inputs = run.read_watch_list(), run.open_service(), run.open_target()
    run_half_hourly_job(*inputs, run.current_tick(), run.max_concurrent)


@command("warehouse", "days", "watch_list", "service_url", **_FETCH_DEFAULTS)
def _fetch_history(run: Run) -> None:
    """Fetch and land the given days of history for every active location query."""
    landing = fetch.history_landing(run.open_warehouse())
    requests = fetch.build_history_requests(run.read_watch_list(), run.days)
    fetch.land_history(requests, run.open_service(), landing, run.max_concurrent)


@command("warehouse", "watch_list", "service_url", **_FETCH_DEFAULTS)
def _poll(run: Run) -> None:
    """Fetch and land current conditions for every polled location query."""
    landing = fetch.poll_landing(run.open_warehouse())
    requests = fetch.build_poll_requests(run.read_watch_list(), run.current_tick())
    fetch.land_polls(requests, run.open_service(), landing, run.max_concurrent)


@command("warehouse", "as_of", responses=None, table=RAW_TABLE, **_JDBC_SINK_DEFAULTS)
def _load_history(run: Run) -> None:
    """Backfill the raw table if it does not exist, otherwise append one day."""
    target = run.open_target()
    load_history(
        run.read_history(days_to_load(run.as_of, target.exists())), target, run.as_of
    )


@command("warehouse", "as_of", responses=None, table=GENERIC_TABLE, separator="_")
def _load_history_generic(run: Run) -> None:
    """Load history, flattening every JSON key in the responses into a column."""
    target = run.open_warehouse().table(run.table)
    responses = run.read_history(days_to_load(run.as_of, target.exists()))
    load_history_generic(responses, target, run.as_of, run.separator)


@command("warehouse", "responses", table=SNAPSHOT_TABLE, **_JDBC_SINK_DEFAULTS)
def _load_snapshots(run: Run) -> None:
    """Load poll response files into the snapshot table."""
    load_snapshots(
        run.spark.read.schema(schemas.POLLS).parquet(run.responses), run.open_target()
    )


@command(
    "warehouse", "responses", table=WEATHER_TABLE, zone="UTC", **_JDBC_SINK_DEFAULTS
)
def _load_weather(run: Run) -> None:
    """Append poll response files without air quality, deriving both timestamps from epochs."""
    responses = run.spark.read.schema(schemas.POLLS).parquet(run.responses)
    load_weather(responses, run.open_target(), run.zone)


@command("warehouse", "folder", table=csv_loads.CSV_TABLE, **_JDBC_SINK_DEFAULTS)
def _replace_from_csv(run: Run) -> None:
    """Overwrite a table's data and schema from CSV files."""
    csv_loads.replace_from_csv(run.folder, run.open_target())


@command("warehouse", "folder", table=RAW_TABLE)
def _append_from_csv(run: Run) -> None:
    """Append CSV files to a table by column name."""
    csv_loads.append_from_csv(run.folder, run.open_warehouse().table(run.table))


@command("warehouse", "jdbc_url", "database_table", "table", connections=8)
def _import_table(run: Run) -> None:
    """Copy a database table into the warehouse."""
    target = run.open_warehouse().table(run.table)
    database_loads.import_table(run.open_database(), run.database_table, target)


@command("warehouse", "jdbc_url", "tables", connections=8)
def _export_tables(run: Run) -> None:
    """Export warehouse tables to a database, overwriting tables of the same name."""
    database_loads.publish_tables(
        map(run.open_warehouse().table, run.tables), run.open_database()
    )


@command("warehouse", table=RAW_TABLE)
def _compact(run: Run) -> None:
    """Compact a table's small batches, by day where applicable."""
    compact_table(run.open_warehouse(), run.table)


@command("warehouse", "table")
def _superseded(run: Run) -> None:
    """Print a table's superseded directories, one per line, for retention cleanup."""
    for path in run.open_warehouse().table(run.table).superseded_folders():
        print(path)


@command("warehouse", responses=None, table=BACKFILL_TABLE)
def _backfill(run: Run) -> None:
    """Backfill every landed day not yet completed, once per location query."""
    Backfill(run.read_history(None), run.open_warehouse(), run.table).run()


@command("warehouse", table=RAW_TABLE)
def _file_by_day(run: Run) -> None:
    """Repartition a raw table by local day. Required once before running reload-days."""
    run.open_warehouse().refile(run.table, corrections.LOCAL_DAY)


@command("warehouse", "days", responses=None, table=RAW_TABLE)
def _reload_days(run: Run) -> None:
    """Overwrite the given days for each location with the latest responses."""
    target = corrections.hourly_table(run.open_warehouse(), run.table)
    corrections.reload_days(run.read_history(run.days), target)


@command("warehouse", source=RAW_TABLE, table=corrections.HOURLY_TABLE)
def _compact_hours(run: Run) -> None:
    """Build the hourly table, with one row per location and hour, from a raw table."""
    warehouse = run.open_warehouse()
    target = corrections.hourly_table(warehouse, run.table)
    corrections.compact_hours(warehouse.table(run.source).read(), target)


@command("warehouse", "as_of", responses=None, table=corrections.HOURLY_TABLE)
def _upsert_hours(run: Run) -> None:
    """Upsert one day's responses into the hourly table, keyed by location and hour."""
    target = corrections.hourly_table(run.open_warehouse(), run.table)
    corrections.upsert_history(run.read_history([run.as_of]), target)


@command("warehouse", source=RAW_TABLE, schema=STAR_SCHEMA)
def _refresh_star(run: Run) -> None:
    """Rebuild the staging view, both dimensions and the fact table from a raw table."""
    warehouse = run.open_warehouse()
    Star(warehouse, run.schema).refresh(warehouse.table(run.source).publish())


@command("warehouse", source=RAW_TABLE, schema=STAR_SCHEMA)
def _refresh_wide_facts(run: Run) -> None:
    """Rebuild both dimensions and the wide fact table, which includes every measurement."""
    warehouse = run.open_warehouse()
    Star(warehouse, run.schema).refresh_wide(warehouse.table(run.source).read())


@command("warehouse", source=RAW_TABLE, table=VERSIONS_TABLE)
def _refresh_district_versions(run: Run) -> None:
    """Rebuild the version history of each location's country and region."""
    warehouse = run.open_warehouse()
    warehouse.table(run.table).replace(
        build_place_versions(warehouse.table(run.source).read())
    )


@command("warehouse", "as_of", responses=None, schema=STAR_SCHEMA)
def _extend_star(run: Run) -> None:
    """Incrementally load one day's responses into the star schema."""
    star = Star(run.open_warehouse(), run.schema)
    star.extend(run.read_history([run.as_of]))


@command("warehouse", "table")
def _publish(run: Run) -> None:
    """Register a table in the Spark catalog so it can be queried with SQL."""
    run.open_warehouse().table(run.table).publish()


@command("warehouse", "feed", responses=None, watch_list=None, every=None)
def _stream(run: Run) -> None:
    """Run a streaming job on the data that has landed since its last run."""
    warehouse = run.open_warehouse()
    job_class = _STREAMING_JOBS[run.feed]
    inputs = [run.read_watch_list()] if job_class is sessions.PollSessionFeed else []
    get_landing = (
        fetch.history_landing
        if job_class is history.HistoryStarFeed
        else fetch.poll_landing
    )
    job = job_class(warehouse, *inputs)
    source_path = run.responses or get_landing(warehouse).responses.location
    if run.every:
        job.start(source_path, run.every).awaitTermination()
    else:
        job.catch_up(source_path)


@command(
    "warehouse",
    "report",
    source=RAW_TABLE,
    snapshots=SNAPSHOT_TABLE,
    watch_list=None,
    table=None,
)
def _report(run: Run) -> None:
    """Run a report or check on warehouse tables and save it, by default as reports.<name>."""
    warehouse = run.open_warehouse()
    readers = {
        "raw": warehouse.table(run.source).read,
        "stored_polls": warehouse.table(run.snapshots).read,
        "responses": fetch.history_landing(warehouse).read,
        "deliveries": fetch.poll_landing(warehouse).read,
        "watch_list": run.read_watch_list,
    }
    warehouse.table(run.table or f"reports.{run.report}").replace(
        build_report(run.report, readers)
    )


@command("name", "data_dir", output=None)
def _query(run: Run) -> None:
    """Run a report, check, model or job dry run against a directory of tables."""
    result = run.query(run.spark, run.data_dir)
    if run.output:
        result.write.parquet(run.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="A weather warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, required, defaults in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *defaults):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option in required, **_OPTIONS[option]
            )
        subparser.set_defaults(action=handler, **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    run = build_parser().parse_args(argv, Run())
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    run.spark = SparkSession.getActiveSession() or build_session()
    run.action(run)
