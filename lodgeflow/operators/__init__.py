"""Reusable DataFrame operators for incremental dimensional modelling.

Every operator is a function from DataFrames (and plain parameters such as
column names and a run clock) to a DataFrame. Stateful ones take the previous
state, or ``None`` on a first load, and return the next; writing is separate.
"""

from lodgeflow.operators.bitemporal import bitemporal_history
from lodgeflow.operators.checks import (
    check_count_match,
    check_not_null,
    check_unique,
    interval_report,
    row_counts,
)
from lodgeflow.operators.components import connected_components
from lodgeflow.operators.dedup import dedup_latest, newest_first
from lodgeflow.operators.increments import (
    DEFAULT_WATERMARK,
    EMPTY_TABLE_MARK,
    filter_high_water_mark,
    get_watermark,
    max_or_default,
    newer_than,
    watermarks,
)
from lodgeflow.operators.joins import (
    current_version_join,
    in_interval,
    lookup_with_default,
    point_in_time_join,
)
from lodgeflow.operators.merge import merge_upsert
from lodgeflow.operators.scd2 import history_from_changes, scd2_check, scd2_dimension

__all__ = [
    "DEFAULT_WATERMARK",
    "EMPTY_TABLE_MARK",
    "bitemporal_history",
    "check_count_match",
    "check_not_null",
    "check_unique",
    "connected_components",
    "current_version_join",
    "dedup_latest",
    "filter_high_water_mark",
    "get_watermark",
    "history_from_changes",
    "in_interval",
    "interval_report",
    "lookup_with_default",
    "max_or_default",
    "merge_upsert",
    "newer_than",
    "newest_first",
    "point_in_time_join",
    "row_counts",
    "scd2_check",
    "scd2_dimension",
    "watermarks",
]
