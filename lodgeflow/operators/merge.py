"""Upsert (merge) of a keyed increment into a table, without a table format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_merge_action"
PARTITION = "partition"
STORED = "_stored_partition"
MATCHED = "_matched"


class DuplicateSourceKeys(ValueError):
    """The increment of a merge holds a key more than once."""


def _key_is_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a non-NULL key occurs twice in ``source`` (one aggregate job)."""
    dup = (
        source.where(~_key_is_null(keys))
        .groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateSourceKeys(f"merge source repeats key {dup[0].asDict()}")


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    with_action: bool = False,
    validate: bool = False,
    null_key_spread: int = 64,
    partition_by: Sequence[str] = (),
    tasks_per_partition: int = 1,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` by equality.

    * A matched key overwrites only ``update_columns``, NULL values included;
      its other columns keep the target's values.
    * A new key inserts the whole source row. A NULL key never matches, so
      such rows are always inserted.
    * Target rows without a match stay; nothing is deleted.

    Values are chosen by presence flags, not ``coalesce``, so an update to
    NULL is applied. The merge is one full outer join on the key: each side
    is shuffled once and every key meets at most one source row. Rows with a
    NULL key cannot match; they get a hash salt as a second join column so
    that many of them spread over ``null_key_spread`` tasks instead of piling
    into one.

    With ``partition_by``, ``source`` comes from :func:`with_stored_partition` and
    rows are shuffled by the stored partition, each over ``tasks_per_partition``
    tasks. The result can then be written by partition without another shuffle.

    ``with_action`` adds ``_merge_action`` = insert, update or keep, for load
    metrics. ``validate`` first checks that source keys are unique.
    """
    keys = list(keys)
    if target is None:
        out = source
        return out.withColumn(ACTION, F.lit("insert")) if with_action else out
    if validate:
        assert_unique_keys(source, keys)
    columns = target.columns
    missing = [c for c in columns if c not in source.columns]
    if missing:
        raise ValueError(f"merge source lacks target columns {missing}")
    bad = [c for c in update_columns if c not in columns]
    if bad:
        raise ValueError(f"update columns not in target: {bad}")

    def salted(df: DataFrame, flag: str) -> DataFrame:
        salt = F.when(
            _key_is_null(keys), F.pmod(F.xxhash64(*columns), F.lit(null_key_spread))
        ).otherwise(F.lit(0))
        if not partition_by:
            return df.select(*columns, salt.alias("_salt"), F.lit(True).alias(flag))
        place = F.col(STORED) if STORED in df.columns else F.struct(*partition_by)
        task = F.pmod(F.xxhash64(*keys, salt), F.lit(tasks_per_partition))
        rows = df.select(*columns, F.xxhash64(place, task).alias("_salt"), F.lit(True).alias(flag))
        return rows.repartition("_salt")

    t = salted(target, "_in_t").alias("t")
    s = salted(source, "_in_s").alias("s")
    cond = F.col("t._salt") == F.col("s._salt")
    for k in keys:
        cond = cond & (F.col(f"t.{k}") == F.col(f"s.{k}"))
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    updates = set(update_columns)
    picked = []
    for c in columns:
        if c in updates and c not in keys:
            value = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        picked.append(value.alias(c))
    if with_action:
        action = F.when(in_t & in_s, "update").when(in_t, "keep").otherwise("insert")
        picked.append(action.alias(ACTION))
    return joined.select(*picked)


def partition_name(columns: Sequence[str]) -> Column:
    """A row's partition as JSON text, NULL values left out; ``{}`` in an unpartitioned table."""
    return F.to_json(F.struct(*columns)) if columns else F.lit("{}")


def with_stored_partition(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """``source`` with the partition that holds each row after a merge, and how many stored rows it ``_matched`` there.

    A matched key stays in the partition that holds it (a row appears once for each,
    if there are several), a new or NULL key goes to that of the source row. Of the
    target only the keys and partition columns are read.
    """
    own = F.struct(*partition_by) if partition_by else F.struct(F.lit(0))
    if target is None:
        return source.withColumns({STORED: own, MATCHED: F.lit(0).cast("bigint")})
    stored = target.where(~_key_is_null(keys)).select(*keys, own.alias("_held_in"))
    # Shuffled by key alone, the counted rows lie as the join needs them.
    stored = stored.repartition(*keys).groupBy(*keys, "_held_in").agg(F.count(F.lit(1)).alias("_held"))
    rows = source.withColumn("_own", own).join(stored, list(keys), "left")
    place = F.when(F.col("_held_in").isNull(), F.col("_own")).otherwise(F.col("_held_in"))
    return rows.select(*source.columns, place.alias(STORED), F.coalesce("_held", F.lit(0)).alias(MATCHED))


def partition_changes(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """``(partition, inserted_rows, updated_rows)``: what merging ``source`` does to each partition.

    Partitions that the merge leaves alone have no row. A ``source`` that comes
    from :func:`with_stored_partition` is not joined again.
    """
    if STORED not in source.columns:
        source = with_stored_partition(target, source.select(*dict.fromkeys([*keys, *partition_by])), keys, partition_by)
    changes = source.groupBy(STORED).agg(
        F.count_if(F.col(MATCHED) == 0).alias("inserted_rows"), F.sum(MATCHED).alias("updated_rows")
    )
    name = F.to_json(STORED) if partition_by else F.lit("{}")
    return changes.select(name.alias(PARTITION), "inserted_rows", "updated_rows")


def in_partitions(table: DataFrame, partition_by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The rows of the named partitions; the condition prunes the scan, so no other partition is read."""
    return table.where(partition_name(partition_by).isin(list(names))) if partition_by else table
