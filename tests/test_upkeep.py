"""Partition-wise upserts, repairs, late dimensions, gold rebuilds and what the load log tells (sf0.001)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lodgeflow.functions.keys import unpacked_keys
from lodgeflow.operators.merge import in_partitions, merge_upsert, partition_changes, with_stored_partition
from lodgeflow.plans import drift, jobs, layers
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.refresh import ENTITIES, Refresh
from lodgeflow.sources.staging import Staging
from lodgeflow.session import configure
from lodgeflow.sources.store import TableStore

UTC = dt.timezone.utc
#: Table -> key, partition of a stored row as text, and the column that tells which run last wrote it.
UPSERTED = {
    "silver_bookings": ("booking_id", "make_date(year, month, day)", "_silver_loaded_at"),
    "silver_hosts": ("host_id", "make_date(year, month, day)", "_silver_loaded_at"),
    "silver_listings": ("listing_id", "make_date(year, month, day)", "_silver_loaded_at"),
    "dim_listing": ("listing_key", "country", "coalesce(effective_to, effective_from)"),
    "fct_bookings": ("booking_id", "booking_date_key", "_gold_loaded_at"),
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("table", UPSERTED)
def test_runs_write_only_the_partitions_they_report(spark, folder, table):
    key, partition, written_at = UPSERTED[table]
    changes = jobs.partition_changes_by_run(spark, folder).where(F.col("table_name") == table).collect()
    reported = {(r.run_at.astimezone(UTC), r.partition_value): (r.inserted_rows, r.updated_rows) for r in changes}
    assert len(reported) == len(changes)
    store, known, files = wh.warehouse(spark, folder), set(), set()
    for version in store.history(table):
        rows = store.read_version(version).selectExpr(
            f"{key} AS k", f"CAST({partition} AS string) AS p", f"unix_timestamp({written_at}) AS t"
        )
        written = [r for r in rows.collect() if r.t == version.run_at.timestamp()]
        inserted = Counter(r.p for r in written if r.k is None or r.k not in known)
        updated = Counter(r.p for r in written if r.k is not None and r.k in known)
        expected = {(version.run_at, p): (inserted[p], updated[p]) for p in inserted | updated}
        assert {k: v for k, v in reported.items() if k[0] == version.run_at} == expected
        assert len(set(version.folders) - files) == len(expected), "an untouched partition was written again"
        known |= {r.k for r in written}
        files = set(version.folders)


def test_merging_by_partition_equals_merging_whole_tables(spark, tmp_path):
    names = ["a b", "Été/1", "50%", "x=y", None, "tail "]
    store = TableStore(spark, f"{tmp_path}/store")
    columns = "id long, place string, n int"
    rows = [(i if i % 7 else None, names[i % 6], 0) for i in range(60)]
    more = [(i if i % 5 else None, names[i % 2], 1) for i in range(50, 70)]
    first, second = (spark.createDataFrame(r, columns) for r in (rows, more))
    store.stage(store.write_partitions(first, "t", dt.datetime(2024, 1, 1), ("place",)), "load")
    before = store.read("t")
    changes = {r.partition: r[1:] for r in partition_changes(before, second, ["id"], ["place"]).collect()}
    assert sum(map(sum, changes.values())) == len(more)
    part = in_partitions(before, ["place"], list(changes))
    assert "Filter to_json" not in part._jdf.queryExecution().executedPlan().toString(), "the scan should skip partitions"
    store.stage(
        store.write_partitions(merge_upsert(part, second, ["id"], ["n"]), "t", dt.datetime(2024, 1, 2), ("place",)), "load"
    )
    expected = merge_upsert(first, second, ["id"], ["n"])
    found = store.read("t").select(*expected.columns)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("tasks", [1, 3])
def test_merging_by_partition_shuffles_stored_rows_once(spark, tmp_path, tasks):
    configure(spark)
    stored = spark.range(600).selectExpr("IF(id % 50 = 0, NULL, id) AS id", "IF(id % 9 = 0, NULL, id % 9) AS place", "0 AS n")
    stored = stored.unionByName(stored.where("id % 11 = 0")).unionByName(stored.where("id % 13 = 0").withColumn("place", F.lit(5)))
    newer = spark.range(300, 900, 2).selectExpr("IF(id % 50 = 0, NULL, id) AS id", "id % 4 AS place", "1 AS n")
    located = with_stored_partition(stored, newer, ["id"], ["place"]).localCheckpoint()
    merged = merge_upsert(stored, located, ["id"], ["n"], partition_by=["place"], tasks_per_partition=tasks)
    assert merged.exceptAll(merge_upsert(stored, newer, ["id"], ["n"])).isEmpty()
    assert merge_upsert(stored, newer, ["id"], ["n"]).exceptAll(merged).isEmpty()
    changes = partition_changes(stored, located, ["id"], ["place"]).agg(F.sum("inserted_rows"), F.sum("updated_rows")).first()
    matched = stored.join(newer, "id").count()
    assert tuple(changes) == (newer.join(stored, "id", "left_anti").count(), matched), "repeated stored keys count each time"
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2, "one shuffle for each side"
    store = TableStore(spark, f"{tmp_path}/store")
    load = store.write(merged, "t", dt.datetime(2024, 1, 1), ("place",), clustered=True)
    files = Counter(f.rpartition("/")[0] for f in store.read_version(load).inputFiles())
    assert len(files) == 10 and max(files.values()) <= tasks, "a partition was scattered over more files than tasks"


def test_fact_rows_carry_dimension_keys_as_bytes_until_they_are_written(spark, folder):
    store = wh.warehouse(spark, folder)
    silver = store.read("silver_bookings")
    rows = Refresh(Staging(spark, folder), store)._keyed_bookings(silver, wh.LAST_RUN)
    assert {dict(rows.dtypes)[key] for key in ("listing_key", "host_key")} == {"binary"}
    dimensions = (store.read(t) for t in ("dim_listing", "dim_host", "dim_booking_status"))
    found, expected = unpacked_keys(rows, layers.HASHED_KEYS), layers.fact_rows(silver, *dimensions, wh.LAST_RUN)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert found.dtypes == expected.dtypes == store.read("fct_bookings").select(*expected.columns).dtypes


def newest(rows, entity):
    """The newest staging row per key: greatest created_at, then the other columns in order, NULLs last."""
    order = ["created_at"] + [c for c in entity.columns if c not in (entity.key, "created_at")]
    found = {}
    for r in rows:
        rank = tuple((r[c] is not None, r[c]) for c in order)
        if r[entity.key] is not None and (r[entity.key] not in found or rank > found[r[entity.key]][0]):
            found[r[entity.key]] = rank, r
    return {key: row for key, (_, row) in found.items()}


def test_drift_names_every_value_that_silver_lost_or_froze(spark, folder):
    found = drift.silver_source_drift(spark, folder).collect()
    expected = set()
    for entity in ENTITIES:
        silver = {r[entity.key]: r for r in wh.table(spark, folder, f"silver_{entity.name}").collect()}
        for key, row in newest(Staging(spark, folder).table(entity.name).collect(), entity).items():
            if key not in silver:
                expected.add((entity.name, key, entity.key, "missing", None, str(key)))
                continue
            for c in entity.attributes:
                issue = "stale" if c in entity.silver_updates else "frozen"
                if silver[key][c] != row[c]:
                    texts = [None if v is None else str(v).lower() if isinstance(v, bool) else str(v) for v in (silver[key][c], row[c])]
                    expected.add((entity.name, key, c, issue, *texts))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.issue for r in found} == {"missing", "stale", "frozen"}
    repaired, staging = wh.warehouse(spark, folder, "repaired"), Staging(spark, folder)
    for entity in ENTITIES:
        left = drift.value_differences(repaired.read(f"silver_{entity.name}"), staging.table(entity.name), entity)
        assert left.where("issue <> 'frozen'").isEmpty()


def seed(path, *added):
    statuses = ["PENDING", "CONFIRMED", "CHECKED_IN", "CHECKED_OUT", "COMPLETED", "CANCELLED", "NO_SHOW", "REFUNDED"]
    lines = [f"{i},{name},,," for i, name in enumerate(statuses, 1)]
    path.write_text("\n".join(["booking_status_key,booking_status,status_category,is_completed,is_active", *lines, *added]) + "\n")
    return str(path)


def test_every_layer_of_every_run_is_timed(spark, folder):
    timings = jobs.warehouse_run_timings(spark, folder).collect()
    assert len(timings) == len({(r.run_at, r.layer) for r in timings}) == 36
    assert all(r.seconds > 0 for r in timings)
    seen = dict(sorted({(r.run_at, r.staging_rows) for r in timings}))
    assert len(seen) == 9 and list(seen.values()) == sorted(seen.values())
    assert sorted(jobs.warehouse_run_timings(spark, folder).collect()) == sorted(timings)


def test_key_sketches_stay_close_to_exact_counts(spark, folder):
    found = jobs.distinct_keys_by_run(spark, folder).collect()
    assert len(found) == 27
    for entity in ENTITIES:
        bronze = [(r[entity.key], r._bronze_loaded_at) for r in wh.table(spark, folder, f"bronze_{entity.name}").collect()]
        for r in (r for r in found if r.table_name == entity.name):
            own = {k for k, at in bronze if at == r.run_at and k is not None}
            every = {k for k, at in bronze if at <= r.run_at and k is not None}
            assert r.appended_rows == sum(at == r.run_at for _, at in bronze)
            assert abs(r.run_keys - len(own)) <= max(1, 0.05 * len(own)) and (own or r.run_keys == 0)
            assert abs(r.total_keys - len(every)) <= max(1, 0.05 * len(every))
