"""Bad bookings rows held at a gate, and host names erased from every layer."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from lodgeflow import schemas
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.quarantine import GatedRefresh
from lodgeflow.plans.refresh import NAMED_TABLES
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.store import TableStore

UTC = dt.timezone.utc
ERASE_AT = dt.datetime(2024, 7, 15, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def first_run(at):
    return next(run for run in wh.QUARTERLY_RUNS if at.astimezone(UTC) <= run)


def test_a_released_row_never_replaces_a_newer_version(spark, tmp_path):
    """Rows made up for the test: two bookings wait for listing 2, one of them has a newer version elsewhere."""
    day = lambda month, n=1: dt.datetime(2023, month, n, tzinfo=UTC)

    def booking(key, listing, created, landed, status="PENDING"):
        return (key, listing, dt.date(2023, 12, 1), 1, None, None, None, status, created, landed)

    bookings = [
        booking(1, 1, day(1), day(1)),
        booking(1, 2, day(2), day(2), "CANCELLED"),  # waits
        booking(2, 2, day(2), day(2), "CONFIRMED"),  # waits
        booking(2, 2, day(2), day(2), "CONFIRMED"),  # a repeated row
        booking(1, 1, day(5), day(5), "COMPLETED"),  # newer than the waiting version
        booking(3, None, day(5), day(5)),
        booking(4, 1, day(5), day(5), "pending"),
    ]
    listings = [(key, 9, *[None] * 8, day(1), landed) for key, landed in ((1, day(1)), (2, day(8)), (None, day(1)))]
    rows = {"bookings": bookings, "listings": listings, "hosts": []}
    for name, data in rows.items():
        schema = schemas.with_landed_at(schemas.ENTITIES[name].schema)
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore(spark, f"{tmp_path}/store")
    refresh = GatedRefresh(Staging(spark, str(tmp_path)), store)
    status = lambda: {r.booking_id: r.booking_status for r in store.read("silver_bookings").collect()}
    seen = []
    for month in (4, 7, 10):
        refresh.run(day(month))
        seen.append(status())
    assert seen == [{1: "PENDING"}, {1: "COMPLETED"}, {1: "COMPLETED", 2: "CONFIRMED"}]
    assert store.read("bronze_bookings").count() == 5
    assert {r.booking_id for r in store.read("fct_bookings").collect()} == {1, 2}


def host_rows(df):
    return {r.host_key: r for r in df.collect()}


def named_in_files(spark, root, ids):
    """Host tables with a stored file, of any version, that holds a name of the hosts ``ids``."""
    found = set()
    for table in NAMED_TABLES:
        files = glob.glob(f"{root}/{table}/**/*.parquet", recursive=True)
        assert files
        rows = spark.read.parquet(*files).where("host_name IS NOT NULL")
        if not rows.join(ids, "host_id", "left_semi").isEmpty():
            found.add(table)
    return found
