"""Readers and writers: staging tables, seeds, the calendar spine, the table store."""

from lodgeflow.sources.calendar import date_spine
from lodgeflow.sources.seeds import load_booking_status, load_seed
from lodgeflow.sources.staging import Staging, read_control_table, scan_table
from lodgeflow.sources.store import TableStore

__all__ = [
    "Staging",
    "TableStore",
    "date_spine",
    "load_booking_status",
    "load_seed",
    "read_control_table",
    "scan_table",
]
