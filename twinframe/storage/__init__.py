"""Parquet storage for results and intermediate tables, in directories shared by all executors."""

from twinframe.storage.scratch import cached, checkpoint, new_folder, save_step
from twinframe.storage.tables import MergedTable, StoredTable, next_number

__all__ = [
    "MergedTable",
    "StoredTable",
    "cached",
    "checkpoint",
    "new_folder",
    "next_number",
    "save_step",
]
