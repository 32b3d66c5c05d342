"""Loads that stop half-way, runs without new input, and ranks and groups at size."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from lodgeflow import schemas
from lodgeflow.operators.components import connected_components
from lodgeflow.operators.increments import max_or_default
from lodgeflow.operators.ranking import dense_rank_desc
from lodgeflow.plans import layers
from lodgeflow.plans.refresh import BRONZE_AND_SILVER, Refresh
from lodgeflow.session import few_rows
from lodgeflow.sources.seeds import load_seed
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.store import LOG_SCHEMA, TableStore

UTC = dt.timezone.utc
FIRST, SECOND, THIRD = (dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 7, 8))


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{spark.sparkContext.getCheckpointDir()}/loads-{uuid.uuid4().hex[:8]}")


def test_a_load_that_dies_before_its_log_row_leaves_nothing(spark, data_dir, store, monkeypatch):
    staging = Staging(spark, f"{data_dir}/sf0.001")
    Refresh(staging, store).run(FIRST, layers_to_run=BRONZE_AND_SILVER)

    def die(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(TableStore, "commit", die)
        with pytest.raises(RuntimeError, match="stopped"):
            Refresh(staging, store).run(SECOND, layers_to_run=BRONZE_AND_SILVER)
    resumed = TableStore(spark, store.root)
    Refresh(staging, resumed).run(SECOND + dt.timedelta(hours=1), visible_until=SECOND, layers_to_run=BRONZE_AND_SILVER)

    whole = TableStore(spark, f"{store.root}-whole")
    for run in (FIRST, SECOND):
        Refresh(staging, whole).run(run, layers_to_run=BRONZE_AND_SILVER)
    for entity in schemas.ENTITIES.values():
        found, expected = (s.read(f"bronze_{entity.name}").select(*entity.columns) for s in (resumed, whole))
        assert found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()


def test_a_run_without_new_input_keeps_all_other_files(spark, data_dir, store):
    refresh = Refresh(Staging(spark, f"{data_dir}/sf0.001"), store)
    refresh.run(SECOND)
    tables = [f"{layer}_{e}" for layer in ("silver",) for e in schemas.ENTITIES]
    tables += ["snp_hosts", "snp_listings", "dim_host", "dim_listing", "fct_bookings"]
    before = {t: store.current(t).folders for t in tables}
    refresh.run(THIRD, visible_until=SECOND)
    assert {t: store.current(t).folders for t in tables} == before
    assert len(store.history("control_table")) == 2


def test_the_mark_reaches_the_scan(spark, data_dir):
    visible = Staging(spark, f"{data_dir}/sf0.001").visible("bookings", SECOND)
    rows = layers.bronze_rows(visible, schemas.BOOKING, FIRST, SECOND)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(created_at" in plan and "LessThanOrEqual(landed_at" in plan


def test_seed_reader_rejects_misfits(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text("code,active\n1,true\n2,\n")
    bad.write_text("code,active\nx,true\n")
    schema = "code int, active boolean"
    assert [tuple(r) for r in load_seed(spark, str(good), schema).collect()] == [(1, True), (2, None)]
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        load_seed(spark, str(bad), schema).collect()


def test_largest_value_or_default(spark):
    assert max_or_default(spark.range(5), "id", -1) == 4
    assert max_or_default(spark.range(0), "id", -1) == max_or_default(None, "id", -1) == -1


def test_ranks_have_no_gaps_at_size(spark):
    n = 250_000
    values = spark.range(n).selectExpr("xxhash64(id) AS v")
    ranked = dense_rank_desc(values, "v", "r", partitions=16)
    assert ranked.selectExpr("min(r)", "max(r)", "count(DISTINCT r)").first()[:] == (1, n, n)


def test_a_long_path_is_one_component(spark):
    path = spark.range(1000).selectExpr("(id * 617) % 1001 AS src", "((id + 1) * 617) % 1001 AS dst")
    assert connected_components(path).selectExpr("count(*)", "max(component)").first()[:] == (1001, 0)


def test_log_rows_travel_with_the_plan(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for folders, table in (([], None), (["a", "b"], "t")):
        rows = [(0, at, "bronze", None, [], None, "{}"), (1, at.astimezone().replace(tzinfo=None), "bronze", table, folders, None, "{}")]
        found = few_rows(spark, rows, LOG_SCHEMA)
        assert found.schema == LOG_SCHEMA and found.exceptAll(spark.createDataFrame(rows, LOG_SCHEMA)).isEmpty()
        assert found.count() == 2 and "LocalRelation" in found._jdf.queryExecution().optimizedPlan().toString()
