"""Incremental-load predicates: high-water marks and control watermarks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mark used when a table has no rows yet: everything is newer.
EMPTY_TABLE_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

# Watermark of a workflow that has never run.
DEFAULT_WATERMARK = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def max_or_default(df: DataFrame | None, column: str, default):
    """Global maximum of ``column``, or ``default`` when there is none.

    One small aggregate job: a partial max per partition, one row to the driver.
    """
    if df is None:
        return default
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return default if value is None else value


def newer_than(column: str, mark) -> Column:
    """``column > mark``: drops ties with the mark, older rows and NULLs.

    With a literal mark the comparison reaches the parquet scan as a pushed
    filter, so row groups entirely at or below the mark are skipped.
    """
    return F.col(column) > F.lit(mark)


def filter_high_water_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly newer than ``mark`` on ``column``."""
    return df.where(newer_than(column, mark))


def watermark_of(control: DataFrame, wf_name: str) -> Column:
    """Aggregate expression: the workflow's largest mark, or the default."""
    mark = F.max(F.when(F.col("wf_name") == F.lit(wf_name), F.col("last_processed_at")))
    return F.coalesce(mark, F.lit(DEFAULT_WATERMARK))


def get_watermark(control: DataFrame | None, wf_name: str):
    """The stored watermark of ``wf_name`` (exact name match), or 2000-01-01 00:00 UTC."""
    if control is None:
        return DEFAULT_WATERMARK
    return control.agg(watermark_of(control, wf_name).alias("w")).first()["w"]


def watermarks(control: DataFrame, wf_names: tuple[str, ...]) -> DataFrame:
    """One row ``(wf_name, watermark)`` per requested workflow, defaults filled in."""
    spark = control.sparkSession
    names = spark.createDataFrame([(n,) for n in wf_names], "wf_name string")
    stored = (
        control.where(F.col("wf_name").isin(*wf_names))
        .groupBy("wf_name")
        .agg(F.max("last_processed_at").alias("mark"))
    )
    return names.join(stored, "wf_name", "left").select(
        "wf_name", F.coalesce("mark", F.lit(DEFAULT_WATERMARK)).alias("watermark")
    )
