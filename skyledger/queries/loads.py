"""Jobs that load the raw tables from API responses, CSV files and databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import start_of_day
from skyledger.operators.columns import conform_to_schema
from skyledger.plans import corrections
from skyledger.plans.backfill import Backfill
from skyledger.plans.csv_loads import CSV_TABLE, append_from_csv, replace_from_csv
from skyledger.plans.database_loads import import_table
from skyledger.plans.generic_load import load_history_generic
from skyledger.plans.history_load import RAW_TABLE, append_history, load_history
from skyledger.plans.loaded_inputs import LoadedInputs
from skyledger.plans.maintenance import compact_table
from skyledger.plans.snapshot_load import SNAPSHOT_TABLE, load_snapshots
from skyledger.plans.targets import DatabaseTarget
from skyledger.queries.dates import FIRST_RUN, NEXT_RUN
from skyledger.schemas import EXTENDED_HOURS, RAW_HOURS
from skyledger.sources.csv_files import unpack_files
from skyledger.sources.database import embedded_database
from skyledger.sources.dataset import read_table
from skyledger.streaming.replay import split_by_arrival
from skyledger.warehouse import Warehouse


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after an initial run, which backfills the previous seven days."""
    target = Warehouse.scratch(spark).table(RAW_TABLE)
    load_history(read_table(spark, data_dir, "history_responses"), target, FIRST_RUN)
    return target.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single-day incremental load into an existing, empty raw table."""
    target = Warehouse.scratch(spark).table(RAW_TABLE)
    target.create(RAW_HOURS)
    load_history(read_table(spark, data_dir, "history_responses"), target, FIRST_RUN)
    return target.read()


def history_load_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after a backfill and the next day's incremental load.

    Each valid response yields one row per hour with the 41 declared columns. Duplicates are kept.
    """
    target = Warehouse.scratch(spark).table(RAW_TABLE)
    for as_of in (FIRST_RUN, NEXT_RUN):
        load_history(read_table(spark, data_dir, "history_responses"), target, as_of)
    return target.read()


def history_load_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and the next day's load without an explicit field list.

    Undeclared keys such as ``is_day`` and the solar metrics are preserved. The returned rows are
    conformed to ``EXTENDED_HOURS``, the columns known so far.
    """
    target = Warehouse.scratch(spark).table(RAW_TABLE)
    for as_of in (FIRST_RUN, NEXT_RUN):
        load_history_generic(
            read_table(spark, data_dir, "history_responses"), target, as_of
        )
    return conform_to_schema(target.read(), EXTENDED_HOURS)


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the snapshot table with an initial load, assigning ids starting at 1."""
    target = Warehouse.scratch(spark).table(SNAPSHOT_TABLE)
    load_snapshots(read_table(spark, data_dir, "current_responses"), target)
    return target.read()


def current_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed polls to a populated snapshot table.

    New ids continue from the maximum existing id, in polling order.
    """
    target = Warehouse.scratch(spark).table(SNAPSHOT_TABLE)
    target.replace(read_table(spark, data_dir, "weather_data"))
    load_snapshots(read_table(spark, data_dir, "current_responses"), target)
    return target.read()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files into one table, merging their schemas and inferring types."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table(CSV_TABLE)
    replace_from_csv(_unpack_csv_deliveries(warehouse, data_dir, "upload"), target)
    return target.read()


def csv_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the exported CSV files and return it in the raw table's schema.

    Column names come from the headers and types are inferred. Over-long records are quarantined.
    """
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table(CSV_TABLE)
    replace_from_csv(_unpack_csv_deliveries(warehouse, data_dir, "export"), target)
    return conform_to_schema(target.read(), RAW_HOURS)


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded CSV files with varying schemas to an empty raw table by column name.

    Missing columns become null. A file with an unknown column is rejected entirely to avoid silent
    data loss.
    """
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table(RAW_TABLE)
    target.create(RAW_HOURS)
    append_from_csv(_unpack_csv_deliveries(warehouse, data_dir, "upload"), target)
    return target.read()


def database_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot table to a database and import it back.

    Requires a local Spark session because the database is embedded.
    """
    target = Warehouse.scratch(spark).table(SNAPSHOT_TABLE)
    with embedded_database(spark) as database:
        database.replace(read_table(spark, data_dir, "weather_data"), "weather_data")
        import_table(database, "weather_data", target)
    return target.read()


def database_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and the next day's load into a database, then read the raw table back.

    Requires a local Spark session because the database is embedded.
    """
    responses = read_table(spark, data_dir, "history_responses")
    warehouse = Warehouse.scratch(spark)
    imported_table = warehouse.table(RAW_TABLE)
    with embedded_database(spark) as database:
        for as_of in (FIRST_RUN, NEXT_RUN):
            load_history(
                responses, DatabaseTarget(database, "weather_daily", warehouse), as_of
            )
        import_table(database, "weather_daily", imported_table)
    return imported_table.read()


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data loaded per request after a backfill is interrupted, resumed and rerun.

    As in an uninterrupted run, each request's latest valid response is loaded exactly once.
    """
    responses = read_table(spark, data_dir, "history_responses")
    backfill = Backfill(responses, Warehouse.scratch(spark))
    # Simulate the worst-case interruption: the first day is written but not yet marked complete.
    backfill.write_days(backfill.pending_days()[:1])
    backfill.run()
    backfill.run()
    return backfill.summary()


def raw_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows and their partition dates after small appends and two compactions.

    The last load receives all responses again and appends only those not yet loaded.
    """
    warehouse = Warehouse.scratch(spark)
    raw_table = warehouse.table(RAW_TABLE)
    raw_table.replace(read_table(spark, data_dir, "weather_daily"))
    responses = read_table(spark, data_dir, "history_responses")
    early_responses = responses.filter(col("fetched_at") < start_of_day(FIRST_RUN))
    for batches in (split_by_arrival(early_responses, "fetched_at", 2), [responses]):
        for batch in batches:
            append_history(LoadedInputs(raw_table).remaining(batch), raw_table)
        raw_table = compact_table(warehouse, RAW_TABLE)
    return spark.table(raw_table.publish()).selectExpr(
        *RAW_HOURS.names, "day AS local_date"
    )


def day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table's rows for each refetched place and day.

    A plain append would keep both versions of the day and duplicate its fact rows.
    """
    target = corrections.hourly_table(Warehouse.scratch(spark), RAW_TABLE)
    target.replace(read_table(spark, data_dir, "weather_daily"))
    corrections.reload_days(read_table(spark, data_dir, "history_responses"), target)
    return target.read()


def hourly_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping the latest row per place and hour.

    ``copies`` is the number of raw rows for that key before deduplication.
    """
    target = Warehouse.scratch(spark).table(corrections.HOURLY_TABLE)
    corrections.compact_hours(read_table(spark, data_dir, "weather_daily"), target)
    return target.read()


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched history in two batches, keeping one row per place and hour.

    The table is seeded with the existing raw rows, and only a newer response updates a row.
    """
    target = corrections.hourly_table(
        Warehouse.scratch(spark), corrections.HOURLY_TABLE
    )
    corrections.upsert_hours(
        read_table(spark, data_dir, "weather_daily"), target, "stored"
    )
    responses = read_table(spark, data_dir, "history_responses")
    for batch_index, batch in enumerate(split_by_arrival(responses, "fetched_at", 2)):
        corrections.upsert_history(batch, target, f"delivery-{batch_index}")
    return target.read()


def _unpack_csv_deliveries(warehouse: Warehouse, data_dir: str, name: str) -> str:
    """Unpack the CSV files of source folder ``name`` to a landing directory and return its path."""
    landing_dir = warehouse.folder("landing", name)
    csv_files = read_table(warehouse.spark, data_dir, "csv_files")
    unpack_files(csv_files.filter(col("folder") == name), landing_dir)
    return landing_dir
