"""Global ranks computed without funnelling all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import shared_dir


def dense_rank_desc(df: DataFrame, column: str, rank_name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_name`` = dense rank of ``column``, highest first, NULLs last.

    A window with no partition key would move every row to one task. Instead
    the distinct values are range-partitioned (descending) and sorted within
    each partition; a value's rank is its position in its partition plus the
    number of values in all earlier partitions. Only one count per partition
    reaches the driver; the offsets go back as a broadcast of that size.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ordered = values.repartitionByRange(n, F.col("_v").desc()).sortWithinPartitions(F.col("_v").desc())
    placed = ordered.select(
        "_v",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    ).select("_v", "_part", (F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + 1).alias("_pos"))
    # Range borders come from a sample that differs between runs, so the
    # partitions are settled before both the counts and the ranks use them.
    shared_dir(spark)
    placed = placed.checkpoint()
    counts = sorted((r["_part"], r["n"]) for r in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    ranks = placed.join(F.broadcast(offset_df), "_part").select(
        "_v", (F.col("_pos") + F.col("_offset")).cast("int").alias(rank_name)
    )
    joined = df.join(ranks, df[column].eqNullSafe(ranks["_v"]), "left").drop("_v")
    return joined.withColumn(rank_name, F.coalesce(F.col(rank_name), F.lit(total + 1).cast("int")))
