"""The quarterly warehouse on sf0.001 against a plain-Python model of the loads,
plus invariants that must hold after any correct refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from lodgeflow import schemas
from lodgeflow.plans import jobs
from lodgeflow.plans import warehouse as wh

UTC = dt.timezone.utc


def utc(v):
    return None if v is None else v.astimezone(UTC)


def newest_key(row, columns):
    """Descending order with NULLs last, as a key for max()."""
    return tuple((row[c] is not None, row[c]) for c in columns)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def staging_rows(spark, folder):
    out = {}
    for name in ("bookings", "hosts", "listings"):
        rows = [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
        for r in rows:
            r["created_at"], r["landed_at"] = utc(r["created_at"]), utc(r["landed_at"])
        out[name] = rows
    return out


def model_bronze(rows, entity):
    bronze, mark = [], None
    for i, run in enumerate(wh.QUARTERLY_RUNS):
        visible = [r for r in rows if r["landed_at"] <= run]
        if i == 0:
            appended = visible
        else:
            floor = mark or dt.datetime(1900, 1, 1, tzinfo=UTC)
            appended = [r for r in visible if r["created_at"] is not None and r["created_at"] > floor]
        seen = [r["created_at"] for r in appended if r["created_at"] is not None]
        if seen:
            mark = max([mark] + seen) if mark else max(seen)
        bronze += [{**{c: r[c] for c in entity.columns}, "_bronze_loaded_at": run} for r in appended]
    return bronze


def model_silver(bronze, entity):
    silver: dict = {}
    nulls: list = []
    mark = None
    others = [c for c in entity.columns if c not in (entity.key, "created_at")]
    order = ["_bronze_loaded_at", "created_at", *others]
    for run in wh.QUARTERLY_RUNS:
        inc = [r for r in bronze if r["_bronze_loaded_at"] <= run and (mark is None or r["_bronze_loaded_at"] > mark)]
        groups: dict = {}
        for r in inc:
            k = r[entity.key]
            if k not in groups or newest_key(r, order) > newest_key(groups[k], order):
                groups[k] = r
        for k, r in groups.items():
            row = {**r, "_silver_loaded_at": run}
            if k is not None and k in silver:
                for c in list(entity.silver_updates) + ["_silver_loaded_at"]:
                    silver[k][c] = row[c]
            elif k is None:
                nulls.append(row)
            else:
                silver[k] = row
        if groups:
            mark = run
    return list(silver.values()) + nulls


def as_tuples(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


@pytest.mark.parametrize("entity", [schemas.BOOKING, schemas.LISTING, schemas.HOST], ids=lambda e: e.name)
def test_bronze_and_silver_match_model(spark, folder, staging_rows, entity):
    bronze_model = model_bronze(staging_rows[entity.name], entity)
    bronze = [r.asDict() for r in jobs.__dict__[f"bronze_{entity.name}_load"](spark, folder).collect()]
    for r in bronze:
        r["created_at"], r["_bronze_loaded_at"] = utc(r["created_at"]), utc(r["_bronze_loaded_at"])
    cols = entity.columns + ["_bronze_loaded_at"]
    assert as_tuples(bronze, cols) == as_tuples(bronze_model, cols)

    silver_model = model_silver(bronze_model, entity)
    silver = [r.asDict() for r in jobs.__dict__[f"silver_{entity.name}_upsert"](spark, folder).collect()]
    for r in silver:
        for c in ("created_at", "_bronze_loaded_at", "_silver_loaded_at"):
            r[c] = utc(r[c])
    cols = entity.columns + ["_bronze_loaded_at", "_silver_loaded_at"]
    assert as_tuples(silver, cols) == as_tuples(silver_model, cols)


def test_fact_agrees_with_silver(spark, folder):
    assert jobs.fact_matches_silver(spark, folder).count() == 0


def test_history_tables_are_well_formed(spark, folder):
    for r in jobs.scd2_history_invariants(spark, folder).collect():
        assert (r.keys_with_several_open, r.overlapping_pairs, r.empty_intervals) == (0, 0, 0), r.table_name
        assert r.open_versions <= r.distinct_keys


def test_as_written_dimension_keeps_closed_versions_current(spark, folder):
    fixed = jobs.dim_host_build(spark, folder)
    as_written = jobs.dim_host_as_written(spark, folder)
    assert as_written.count() == fixed.count()
    assert as_written.where("NOT is_current").count() == 0
    assert fixed.where("NOT is_current").count() > 0


def test_restart_gives_the_same_fact(spark, folder):
    cols = jobs.refresh_restart_after_failure(spark, folder).columns
    straight = jobs.fct_bookings_build(spark, folder).where("booking_id IS NOT NULL").select(*cols)
    restarted = jobs.refresh_restart_after_failure(spark, folder)
    assert straight.exceptAll(restarted).count() == 0 and restarted.exceptAll(straight).count() == 0
    bronze = wh.table(spark, folder, "bronze_bookings", variant="restart")
    assert bronze.where("hour(_bronze_loaded_at) = 1").count() == 0


def test_rerun_changes_only_watermarks(spark, folder):
    control = jobs.refresh_rerun_without_new_input(spark, folder).collect()
    assert sorted(r.wf_name for r in control) == list(wh.RERUN_AT and ["dim_host", "dim_listing", "fct_bookings"])
    assert {utc(r.last_processed_at) for r in control} == {wh.RERUN_AT}
    for table in ("bronze_bookings", "silver_bookings", "snp_listings", "dim_listing", "fct_bookings"):
        before = wh.table(spark, folder, table)
        after = wh.table(spark, folder, table, variant="rerun")
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0, table


def model_marks(rows):
    """Mark each bronze run filtered on, and the reason a staging row is never appended."""
    marks, mark = {}, None
    for i, run in enumerate(wh.QUARTERLY_RUNS):
        marks[run] = mark
        visible = [r for r in rows if r["landed_at"] <= run]
        if i == 0:
            appended = visible
        else:
            floor = mark or dt.datetime(1900, 1, 1, tzinfo=UTC)
            appended = [r for r in visible if r["created_at"] is not None and r["created_at"] > floor]
        seen = [r["created_at"] for r in appended if r["created_at"] is not None]
        if seen:
            mark = max([mark] + seen) if mark else max(seen)
    reasons: dict = {}
    for r in rows:
        first = next(run for run in wh.QUARTERLY_RUNS if r["landed_at"] <= run)
        if first == wh.QUARTERLY_RUNS[0]:
            continue
        m = marks[first] or dt.datetime(1900, 1, 1, tzinfo=UTC)
        if r["created_at"] is None:
            reason = "null_created_at"
        elif r["created_at"] == m:
            reason = "equals_mark"
        elif r["created_at"] < m:
            reason = "late"
        else:
            continue
        reasons[reason] = reasons.get(reason, 0) + 1
    return marks, reasons


def test_load_audits_match_model(spark, folder, staging_rows):
    marks_table = {(r.table_name, utc(r.run_at)): r for r in jobs.staging_high_water_marks(spark, folder).collect()}
    assert len(marks_table) == 27
    dropped = {(r.table_name, r.reason): r.dropped_rows for r in jobs.late_rows_dropped_by_bronze(spark, folder).collect()}
    for name in ("bookings", "hosts", "listings"):
        marks, reasons = model_marks(staging_rows[name])
        for run, mark in marks.items():
            got = utc(marks_table[(name, run)].high_water_mark)
            assert got == (mark or dt.datetime(1900, 1, 1, tzinfo=UTC)), (name, run)
        assert {k[1]: v for k, v in dropped.items() if k[0] == name} == reasons, name
    audit = jobs.load_audit_by_run(spark, folder).collect()
    assert len(audit) == 27
    assert all(r.inserted_rows + r.updated_rows == r.deduplicated_rows for r in audit)
