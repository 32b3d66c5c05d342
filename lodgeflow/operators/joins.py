"""Joins of facts to versioned dimensions and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_interval(at: Column, valid_from: Column, valid_to: Column) -> Column:
    """``valid_from <= at < valid_to``, an open (NULL) end counting as infinity."""
    return (at >= valid_from) & ((at < valid_to) | valid_to.isNull())


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: Column,
    valid_from: str,
    valid_to: str,
    take: dict[str, str],
) -> DataFrame:
    """Left join each fact to the version of its key valid at ``at``.

    ``take`` maps dimension columns to output names. A fact with no valid
    version gets NULLs; overlapping versions would multiply it, so the
    versions must not overlap (see the history checks). The equality key is
    what Spark plans the join on (sort-merge or broadcast by size, with
    adaptive skew splitting of hot keys on the fact side); the interval is a
    residual condition evaluated inside the join, never a nested loop.
    """
    d = dim.select(
        F.col(dim_key).alias("_pit_key"),
        F.col(valid_from).alias("_pit_from"),
        F.col(valid_to).alias("_pit_to"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    f = facts.withColumn("_pit_at", at)
    cond = (f[fact_key] == d["_pit_key"]) & in_interval(f["_pit_at"], d["_pit_from"], d["_pit_to"])
    joined = f.join(d, cond, "left")
    return joined.drop("_pit_key", "_pit_from", "_pit_to", "_pit_at")


def current_version_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    take: dict[str, str],
    current_flag: str = "is_current",
) -> DataFrame:
    """Left join each fact to the current version of its key.

    The flag filters the dimension before the join, so facts without a
    current version survive with NULLs.
    """
    d = dim.where(F.col(current_flag)).select(
        F.col(dim_key).alias("_cur_key"), *[F.col(src).alias(dst) for src, dst in take.items()]
    )
    joined = facts.join(d, facts[fact_key] == d["_cur_key"], "left")
    return joined.drop("_cur_key")


def lookup_with_default(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    value: str,
    default,
    alias: str | None = None,
) -> DataFrame:
    """Exact, case-sensitive lookup of ``on``; a miss or NULL gets ``default``.

    Only for lookups of a fixed, small size (a seed): the lookup is broadcast.
    """
    name = alias or value
    small = lookup.select(F.col(on).alias("_lk_on"), F.col(value).alias("_lk_value"))
    joined = facts.join(F.broadcast(small), facts[on] == F.col("_lk_on"), "left")
    return joined.withColumn(name, F.coalesce(F.col("_lk_value"), F.lit(default))).drop(
        "_lk_on", "_lk_value"
    )
