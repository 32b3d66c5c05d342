"""Latest-row deduplication: keep the newest row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Descending order on ``columns`` with NULLs last: the greatest row first."""
    return [F.col(c).desc_nulls_last() for c in columns]


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    rank_column: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row under ``order_by``.

    ``order_by`` holds column names (taken descending, NULLs last) or full
    sort expressions. Put every column in the order, up to exact repeats, and
    the winner is deterministic. NULL keys form one group, as ``PARTITION BY``
    does.

    ``row_number() = 1`` lets Catalyst plan a partial ``WindowGroupLimit``
    before the shuffle, so even a key holding a third of all rows reaches the
    final window as at most one row per input partition.
    """
    order = [F.col(o).desc_nulls_last() if isinstance(o, str) else o for o in order_by]
    name = rank_column or "_dedup_rn"
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    kept = ranked.where(F.col(name) == 1)
    return kept if rank_column else kept.drop(name)
