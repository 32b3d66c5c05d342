"""Type-2 change history.

Two ways to build it:

* :func:`scd2_check` compares the current state of a source with the open
  versions at each run (a snapshot): versions start at the run clock.
* :func:`history_from_changes` rebuilds the whole history from a change log
  at once: versions start at the row's own ``created_at``.

Intervals are half-open ``[valid_from, valid_to)``; a NULL end means open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.keys import scd_id, surrogate_key

SCD_COLUMNS = ("dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to")


def any_differs(columns: Sequence[str], left: str, right: str) -> Column:
    """True when any column differs between two aliases; NULL equals NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _open_version(source: DataFrame, key: str, run_at: dt.datetime) -> DataFrame:
    r = F.lit(run_at).cast("timestamp")
    return source.select(
        *source.columns,
        scd_id(key, r).alias("dbt_scd_id"),
        r.alias("dbt_updated_at"),
        r.alias("dbt_valid_from"),
        F.lit(None).cast("timestamp").alias("dbt_valid_to"),
    )


def scd2_check(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    check_columns: Sequence[str],
    run_at: dt.datetime,
    invalidate_hard_deletes: bool = True,
) -> DataFrame:
    """Next history after comparing ``source`` with the open versions at ``run_at``.

    ====================  ==============================================
    open version / source  result
    ====================  ==============================================
    none / present         insert, valid from ``run_at``
    present / all equal    nothing (unchecked columns keep old values)
    present / differs      close at ``run_at`` (only ``dbt_valid_to``), insert
    present / absent       close at ``run_at`` if ``invalidate_hard_deletes``
    ====================  ==============================================

    Source rows with a NULL key take no part. The open versions and the
    source are joined once (a full outer join on the key); each joined row
    yields its closed old version and/or its new version through one
    ``explode``, so the join runs once. Closed versions pass through untouched.
    """
    src = source.where(F.col(key).isNotNull())
    if history is None:
        return _open_version(src, key, run_at)
    cols = src.columns
    hist_cols = history.columns
    r = F.lit(run_at).cast("timestamp")
    closed = history.where(F.col("dbt_valid_to").isNotNull())
    o = history.where(F.col("dbt_valid_to").isNull()).withColumn("_in_o", F.lit(True)).alias("o")
    s = src.withColumn("_in_s", F.lit(True)).alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    in_o = F.col("o._in_o").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    changed = in_o & in_s & any_differs(check_columns, "o", "s")
    close = changed | (in_o & ~in_s) if invalidate_hard_deletes else changed
    old_row = F.struct(
        *[
            (
                F.when(close, r).otherwise(F.col("o.dbt_valid_to"))
                if c == "dbt_valid_to"
                else F.col(f"o.{c}")
            ).alias(c)
            for c in hist_cols
        ]
    )
    new_values = {c: F.col(f"s.{c}") for c in cols}
    new_values.update(
        {
            "dbt_scd_id": scd_id(F.col(f"s.{key}"), r),
            "dbt_updated_at": r,
            "dbt_valid_from": r,
            "dbt_valid_to": F.lit(None).cast("timestamp"),
        }
    )
    new_row = F.struct(*[new_values[c].alias(c) for c in hist_cols])
    rows = F.array(
        F.when(in_o, old_row),
        F.when(in_s & (~in_o | changed), new_row),
    )
    touched = (
        joined.select(F.explode(rows).alias("v")).where(F.col("v").isNotNull()).select("v.*")
    )
    return closed.unionByName(touched)


def scd2_dimension(
    history: DataFrame,
    key: str,
    key_name: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Publish snapshot history as a dimension.

    ``key_name`` = MD5 of ``key-valid_from``; ``effective_from/_to`` copy the
    validity; ``is_current`` = the end is NULL.
    """
    return history.select(
        surrogate_key(F.col(key), F.date_format("dbt_valid_from", "yyyy-MM-dd HH:mm:ss")).alias(
            key_name
        ),
        F.col(key),
        *[F.col(a) for a in attributes],
        F.col("dbt_valid_from").alias("effective_from"),
        F.col("dbt_valid_to").alias("effective_to"),
        F.col("dbt_valid_to").isNull().alias("is_current"),
        "dbt_scd_id",
        "dbt_updated_at",
    )


def history_from_changes(
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    ts: str = "created_at",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Type-2 history of ``key`` rebuilt from a change log.

    Rows with a NULL key or time are ignored. Among rows of one key with the
    same ``ts`` the greatest by ``tie_break`` (default: the attributes, in
    order, descending, NULLs last) wins. A row opens a version unless its
    attributes equal those of the version open before it (NULL equals NULL).
    ``valid_to`` is the next version's start; ``is_current`` marks the last.

    Everything is windowed by ``key`` only, so one shuffle serves the three
    window passes.
    """
    tie = list(tie_break) if tie_break is not None else list(attributes)
    rows = changes.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, ts, *attributes, *[t for t in tie if t not in attributes and t not in (key, ts)]
    )
    by_key = Window.partitionBy(key)
    order = by_key.orderBy(F.col(ts).asc(), *[F.col(t).desc_nulls_last() for t in tie])
    first_of_time = F.lag(ts).over(order).isNull() | (F.lag(ts).over(order) != F.col(ts))
    kept = rows.withColumn("_first", first_of_time).where("_first").drop("_first")
    kept_order = by_key.orderBy(F.col(ts).asc())
    differs = F.lit(False)
    for a in attributes:
        differs = differs | ~F.col(a).eqNullSafe(F.lag(a).over(kept_order))
    opening = (
        kept.withColumn("_opens", F.lag(ts).over(kept_order).isNull() | differs)
        .where("_opens")
        .drop("_opens")
    )
    versions = opening.select(
        key,
        *attributes,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(kept_order).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())
