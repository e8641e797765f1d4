"""Compact growing tables to maintain read performance."""

from skyledger.plans.corrections import LOCAL_DAY
from skyledger.schemas import PLACE
from skyledger.warehouse import Table, Warehouse


def compact_table(warehouse: Warehouse, name: str) -> Table:
    """Compact a table's small batches, preserving its rows and load history.

    A raw hourly table is partitioned by local date on its first compaction. After that, only
    partitions with new rows are rewritten. This run's superseded files are deleted; those from
    earlier runs may still be in use, and stay in ``superseded_folders`` for a retention policy.
    """
    table = warehouse.table(name)
    if table.day is None and {*PLACE, "time"} <= set(table.schema.names):
        table = warehouse.refile(name, LOCAL_DAY)
    else:
        table.compact()
    table.shed()
    return table
