"""Column expressions shared by the layers and reports."""

from lodgeflow.functions.dates import (
    date_key,
    date_parts,
    day_name,
    day_of_week,
    fiscal_year,
    is_weekend,
    month_name,
    week_of_year,
)
from lodgeflow.functions.keys import scd_id, surrogate_key, timestamp_text
from lodgeflow.functions.measures import per_night, total_revenue
from lodgeflow.functions.text import normalise_key, normalise_status

__all__ = [
    "date_key",
    "date_parts",
    "day_name",
    "day_of_week",
    "fiscal_year",
    "is_weekend",
    "month_name",
    "normalise_key",
    "normalise_status",
    "per_night",
    "scd_id",
    "surrogate_key",
    "timestamp_text",
    "total_revenue",
    "week_of_year",
]
