"""Storage layer for tables and intermediate results."""

from skyledger.warehouse.commits import writing_together
from skyledger.warehouse.scratch import cached, checkpoint, scratch_folder
from skyledger.warehouse.tables import DatedTable, SparseTable, Table, Warehouse

__all__ = [
    "DatedTable",
    "SparseTable",
    "Table",
    "Warehouse",
    "cached",
    "checkpoint",
    "scratch_folder",
    "writing_together",
]
