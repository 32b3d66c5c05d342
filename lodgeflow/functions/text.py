"""Text normalisation used by profiles and reports (never by the layers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight booking statuses the status lookup knows, in key order.
CANONICAL_STATUSES = (
    "PENDING",
    "CONFIRMED",
    "CHECKED_IN",
    "CHECKED_OUT",
    "COMPLETED",
    "CANCELLED",
    "NO_SHOW",
    "REFUNDED",
)

# Statuses in the Cancelled category of the lookup.
CANCELLED_STATUSES = ("CANCELLED", "NO_SHOW", "REFUNDED")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_status(status) -> Column:
    """Status with surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(_c(status)))


def normalise_key(value) -> Column:
    """Text with surrounding spaces removed and lower-cased (e.g. country keys)."""
    return F.lower(F.trim(_c(value)))
