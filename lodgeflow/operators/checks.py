"""Data-quality checks. A check returns the offending rows; empty means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with ``count``.

    A plain aggregation: partial counts per partition before the shuffle.
    """
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row ``(source_count, target_count)`` from a single job over both inputs."""
    s = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    return s.unionByName(t).agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_count"),
    )


def check_count_match(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row ``(source_count, bronze_count, difference)`` when the counts differ."""
    counts = row_counts(source, target)
    return counts.where(F.col("source_count") != F.col("target_count")).select(
        "source_count",
        F.col("target_count").alias("bronze_count"),
        (F.col("source_count") - F.col("target_count")).alias("difference"),
    )


def interval_report(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Validity checks of a versioned table, as one row.

    versions, distinct_keys, open_versions, keys_with_several_open,
    overlapping_pairs (unordered pairs of versions of one key whose half-open
    intervals intersect; NULL end = open) and empty_intervals (end <= start).

    Overlaps are counted by a sweep, not by pairing versions: each non-empty
    interval emits a +1 event at its start and a -1 at its end; ends sort
    before starts at the same instant (half-open), and each start adds the
    number of intervals already active. That counts every intersecting pair
    once, in one window pass per key.
    """
    rows = df.select(F.col(key).alias("k"), F.col(start).alias("s"), F.col(end).alias("e"))
    per_key = rows.groupBy("k").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("e").isNull()).alias("open_versions"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("versions"),
        F.count_if(F.col("k").isNotNull()).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum("open_versions"), F.lit(0)).cast("bigint").alias("open_versions"),
        F.count_if(F.col("open_versions") > 1).cast("bigint").alias("keys_with_several_open"),
    )
    valid = rows.where(F.col("e").isNull() | (F.col("e") > F.col("s")))
    events = valid.select(
        "k",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("t"), F.lit(1).alias("order"), F.lit(1).alias("delta")),
                F.when(
                    F.col("e").isNotNull(),
                    F.struct(F.col("e").alias("t"), F.lit(0).alias("order"), F.lit(-1).alias("delta")),
                ),
            )
        ).alias("ev"),
    ).where(F.col("ev").isNotNull()).select("k", "ev.*")
    w = Window.partitionBy("k").orderBy("t", "order").rowsBetween(Window.unboundedPreceding, -1)
    active = events.withColumn("_active", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    overlaps = active.where(F.col("delta") == 1).select(
        F.col("_active").cast("bigint").alias("overlapping_pairs")
    )
    empties = rows.select(
        F.when(F.col("e").isNotNull() & (F.col("e") <= F.col("s")), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("empty_intervals")
    )
    metrics = list(summary.columns) + ["overlapping_pairs", "empty_intervals"]
    parts = [summary, overlaps, empties]
    long = None
    for part in parts:
        filled = part.select(
            *[
                (F.col(m) if m in part.columns else F.lit(0)).cast("bigint").alias(m)
                for m in metrics
            ]
        )
        long = filled if long is None else long.unionByName(filled)
    return long.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])
