from datetime import date
from posixpath import dirname

import pytest
from pyspark.sql.functions import col, lit

from skyledger.schemas import DECLARED_SNAPSHOTS
from skyledger.warehouse import Warehouse, writing_together
from tests.builders import with_failing_column, make_df, values

MONDAY = date(2024, 4, 8)
TUESDAY = date(2024, 4, 9)
FRIDAY = date(2024, 4, 12)


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table("raw.things")
    seeded_table.append(make_df(spark, "n bigint, text string", [(1, "one")]))
    return seeded_table


@pytest.fixture
def dated(spark, warehouse):
    seeded_table = warehouse.dated_table("raw.dated", "dt")
    seeded_table.append(
        make_df(spark, "n bigint, dt date", [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    return seeded_table


def test_append_matches_by_name_and_fills_missing_columns(spark, table):
    table.append(make_df(spark, "text string, n bigint", [("two", 2)]))
    table.append(make_df(spark, "n bigint", [(3,)]))
    assert values(table.read()) == [(1, "one"), (2, "two"), (3, None)]


def test_append_rejects_unknown_columns(table):
    with pytest.raises(ValueError, match="no column extra"):
        table.append(table.read().withColumn("extra", lit(1)))


def test_append_is_idempotent_per_batch_id(table):
    df = table.read()
    for batch_id in ("day-1", "day-1", "1"):
        table.append(df, batch_id)
    assert table.read().count() == 3
    table.compact()
    table.append(table.read(), "1")
    assert table.read().count() == 3 and len(table.read().inputFiles()) == 1


def test_replace_supports_self_overwrite_with_new_schema(table):
    original_df = table.read()
    original_location = table.location
    table.replace(original_df.select((col("n") + 1).alias("next")))
    assert table.read().columns == ["next"] and values(table.read()) == [2]
    assert values(original_df) == [(1, "one")]
    assert list(map(dirname, table.superseded_folders())) == [original_location]


def test_failed_write_aborts_all_grouped_writes(warehouse, table):
    other_table = warehouse.table("raw.other")
    with pytest.raises(Exception, match="stopped"), writing_together():
        table.append(table.read())
        other_table.append(with_failing_column(table.read(), "n"))
    assert table.read().count() == 1
    assert not other_table.exists()


def test_last_serial_ignores_empty_batches(warehouse, table):
    table.append(table.read().filter("false"))
    assert table.last_serial("n") == 1
    assert warehouse.table("raw.absent").last_serial("n") == 0


def test_table_is_readable_from_new_session(spark, warehouse, table):
    reopened = Warehouse(spark.newSession(), warehouse.folder(), "other_").table(
        table.name
    )
    assert reopened.exists() and values(reopened.read()) == [(1, "one")]


def test_published_table_reflects_later_writes(spark, table):
    name = table.publish()
    assert spark.table(name).count() == 1
    table.append(table.read())
    assert spark.table(name).count() == 2
    table.replace(table.read().withColumn("n", col("n") + 1))
    assert values(spark.table(name), "n") == [2, 2]
    table.replace(table.read().select("text"))
    assert values(spark.table(name)) == ["one", "one"]


def test_publish_rejects_name_conflict_with_view(warehouse, table):
    warehouse.catalog.publish_view(table.name, "SELECT 1 AS n")
    with pytest.raises(ValueError, match="is taken"):
        table.publish()


def test_date_partitions_are_read_and_replaced_independently(spark, dated):
    dated.append(make_df(spark, "n bigint, dt date", [(4, MONDAY), (5, FRIDAY)]))
    assert values(dated.read([MONDAY, None]), "n") == [1, 3, 4]
    assert dated.read([]).isEmpty()

    dated.replace_days(
        make_df(spark, "n bigint, dt date", [(6, MONDAY)]), [MONDAY, TUESDAY]
    )
    assert values(dated.read(), "n") == [3, 5, 6]
    assert dated.days(since=FRIDAY) == [FRIDAY]
    assert len(dated.superseded_folders()) == 3


def test_published_table_excludes_superseded_partitions(spark, dated):
    name = dated.publish()
    dated.replace_days(make_df(spark, "n bigint, dt date", [(6, MONDAY)]), [MONDAY])
    assert values(spark.table(name), "n", "day") == [
        (2, TUESDAY),
        (3, None),
        (6, MONDAY),
    ]


def test_reopened_table_retains_partitioning(spark, warehouse, dated):
    dated.replace_days(make_df(spark, "n bigint, dt date", []), [MONDAY])
    assert values(warehouse.table(dated.name).read(), "n") == [2, 3]


def test_unpartitioned_table_requires_migration_before_access_by_date(warehouse, table):
    partition_expr = f"DATE '{MONDAY}' + int(n)"
    with pytest.raises(ValueError, match="refiled"):
        warehouse.dated_table(table.name, partition_expr)
    warehouse.refile(table.name, partition_expr)
    assert values(
        warehouse.dated_table(table.name, partition_expr).read([TUESDAY])
    ) == [(1, "one")]


def test_last_serial_returns_max_across_batches(spark, table):
    for serial, expected_max in ((3, 3), (2, 3), (7, 7), (None, 7), (1, 7)):
        table.append(make_df(spark, "n bigint", [(serial,)]))
        assert table.last_serial("n") == expected_max
    table.replace(make_df(spark, "n bigint", [(-4,)]))
    assert table.last_serial("n") == -4


@pytest.mark.parametrize("renames", range(6))
def test_write_is_atomic_when_interrupted_between_renames(
    spark, dated, monkeypatch, renames
):
    files, completed_moves = dated.warehouse.files, []
    original_move = files.move

    def move_until_interrupted(source, target):
        if len(completed_moves) == renames:
            raise KeyboardInterrupt
        completed_moves.append(original_move(source, target))

    dated.last_serial("n")
    monkeypatch.setattr(files, "move", move_until_interrupted)
    with pytest.raises(KeyboardInterrupt):
        dated.replace_days(
            make_df(spark, "n bigint, dt date", [(6, MONDAY), (7, FRIDAY)]), [], "x"
        )

    reopened = Warehouse(spark, files.root, "other_").table(dated.name)
    state = (
        values(reopened.read(), "n"),
        reopened.last_serial("n"),
        reopened.has_batch("x"),
    )
    assert state == (([2, 3, 6, 7], 7, True) if renames else ([1, 2, 3], 3, False))


def test_cleanup_deletes_only_superseded_folders_from_same_run(spark, warehouse, dated):
    later_run_table = Warehouse(spark, warehouse.folder(), "other_").table(dated.name)
    for n in (6, 7):
        later_run_table.replace_days(
            make_df(spark, "n bigint, dt date", [(n, MONDAY)]), [MONDAY]
        )
    later_run_table.shed()
    [remaining_folder] = later_run_table.superseded_folders()
    assert values(spark.read.parquet(remaining_folder), "n") == [1]
    assert values(later_run_table.read(), "n") == [2, 3, 7]


def test_compact_rewrites_only_partitions_with_multiple_batches(spark, dated):
    name = dated.publish()
    tuesday_files = dated.read([TUESDAY]).inputFiles()
    dated.append(make_df(spark, "n bigint, dt date", [(1, MONDAY), (4, None)]))
    dated.compact()
    assert values(spark.table(name), "n") == [1, 1, 2, 3, 4]
    assert (
        len(dated.read().inputFiles()) == 3
        and dated.read([TUESDAY]).inputFiles() == tuesday_files
    )


def test_append_enforces_declared_column_lengths(spark, warehouse):
    warehouse.table("raw.snapshots").create(DECLARED_SNAPSHOTS)
    table = warehouse.table("raw.snapshots")
    table.append(make_df(spark, "wind_dir string", [("N" * 50,)]))
    with pytest.raises(Exception, match="wind_dir is longer than 50"):
        table.append(make_df(spark, "wind_dir string", [("N",), ("N" * 51,)]))
    assert table.read().count() == 1
