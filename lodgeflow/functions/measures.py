"""Revenue measures of a booking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_revenue(amount, *fees) -> Column:
    """Amount plus fees as decimal(14,2); NULL if any part is NULL."""
    out = _c(amount)
    for fee in fees:
        out = out + _c(fee)
    return out.cast("decimal(14,2)")


def per_night(amount, nights, scale: int = 2) -> Column:
    """Amount per night rounded half-up to ``scale`` places; NULL for 0 or NULL nights.

    Decimal division keeps the value exact before rounding, so 2.01 / 2 gives
    1.01 (half-up), not the 1.00 a floating-point division could give.
    """
    den = _c(nights)
    safe = F.when(den != 0, den)
    return F.round(_c(amount) / safe, scale).cast(f"decimal(13,{scale})")
