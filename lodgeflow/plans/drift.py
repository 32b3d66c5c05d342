"""What the stored silver tables lost or froze, value by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.dedup import dedup_latest
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.refresh import ENTITIES, silver_table
from lodgeflow.sources.staging import Staging


def value_differences(silver: DataFrame, staged: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Each value of a silver table that differs from the newest staged version of its key.

    One row per key and column. ``issue`` is frozen for columns that a silver
    upsert never overwrites, stale for all others (NULL equals NULL), and missing,
    with one row, for a key that silver lacks. Rows without a key take no part.
    """
    compared = entity.attributes
    newest = dedup_latest(
        staged.where(F.col(entity.key).isNotNull()).select(*entity.columns), [entity.key], ["created_at", *compared]
    )
    stored = silver.select(F.col(entity.key).alias("stored_key"), F.struct(*compared).alias("stored"))
    missing = F.col("stored_key").isNull()

    def difference(applies, column: str, issue: str, stored_value):
        return F.when(
            applies,
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(issue).alias("issue"),
                stored_value.cast("string").alias("silver_value"),
                F.col(column).cast("string").alias("source_value"),
            ),
        )

    found = [difference(missing, entity.key, "missing", F.lit(None))]
    for c in compared:
        old = F.col(f"stored.{c}")
        issue = "stale" if c in entity.silver_updates else "frozen"
        found.append(difference(~missing & ~old.eqNullSafe(F.col(c)), c, issue, old))
    return (
        newest.join(stored, F.col(entity.key) == F.col("stored_key"), "left")
        .select(F.lit(entity.name).alias("table_name"), F.col(entity.key).alias("key"), F.explode(F.array_compact(F.array(*found))).alias("d"))
        .select("table_name", "key", "d.*")
    )


def silver_source_drift(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Values in which silver, after all quarterly runs, differs from the newest version in staging."""
    store, staging = wh.warehouse(spark, staging_dir), Staging(spark, staging_dir)
    return reduce(
        DataFrame.unionByName,
        [value_differences(store.read(silver_table(e)), staging.table(e.name), e) for e in ENTITIES],
    )
