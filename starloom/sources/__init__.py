"""Readers for feeds, staged snapshots and published state; the load-folder store."""

from starloom.sources.feed import accepted_rows, classify_lines, file_summary, read_delimited, rejected_lines
from starloom.sources.store import LoadInfo, LoadStore, shared_folder
from starloom.sources.tables import as_date, ensure_table, read_table, snapshot_rows, table_path

__all__ = [
    "LoadInfo",
    "LoadStore",
    "accepted_rows",
    "as_date",
    "classify_lines",
    "ensure_table",
    "file_summary",
    "read_delimited",
    "read_table",
    "rejected_lines",
    "shared_folder",
    "snapshot_rows",
    "table_path",
]
