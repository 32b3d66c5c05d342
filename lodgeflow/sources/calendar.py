"""Calendar spine: one row per day, generated inside Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One ``date_day`` row per day in ``[start, end)``; the end is excluded.

    An empty range gives an empty frame (``sequence`` would count down).
    Days are generated by ``sequence`` + ``explode`` on the executors, so no
    list of dates passes through the driver.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    base = spark.range(1).select(
        F.lit(start_d).alias("s"), F.date_sub(F.lit(end_d), 1).alias("e")
    )
    if end_d <= start_d:
        return base.where(F.lit(False)).select(F.col("s").alias("date_day"))
    return base.select(F.explode(F.sequence("s", "e")).alias("date_day"))
