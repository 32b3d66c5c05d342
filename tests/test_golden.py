"""Two incremental runs over hand-built staging rows with known results.

The rows are made up for the test; each exercises one rule of the layers
(named in the comment beside it).
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from lodgeflow import schemas
from lodgeflow.functions.keys import NULL_PART
from lodgeflow.plans import star
from lodgeflow.plans.refresh import Refresh
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.store import TableStore

UTC = dt.timezone.utc
R1 = dt.datetime(2024, 1, 10, tzinfo=UTC)
R2 = dt.datetime(2024, 2, 10, tzinfo=UTC)


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=UTC)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def landed(run):
    return R1 - dt.timedelta(hours=1) if run == 1 else R2 - dt.timedelta(hours=1)


HOSTS = [
    (1, 1, "Ada", d("2020-01-01"), False, 90, ts("2024-01-01")),   # base row
    (1, 2, "Bo", d("2021-05-05"), True, None, ts("2024-01-02")),   # NULL in a checked column
    (2, 1, "Ada", d("2020-01-01"), False, None, ts("2024-02-01")),  # update to NULL opens a version
    (2, 2, "Bo", d("2021-05-06"), True, None, ts("2024-02-02")),   # unchecked change opens none
    (2, 3, "Cy", d("2022-01-01"), False, 80, ts("2024-01-02")),    # ties with the mark: dropped
]
LISTINGS = [
    (1, 10, 1, D("100.00"), ts("2024-01-01")),  # base row
    (1, 11, 1, D("60.00"), ts("2024-01-02")),   # second listing of one host
    (2, 10, 2, D("120.00"), ts("2024-02-01")),  # price changes; owner stays 1 in silver
]
BOOKINGS = [
    (1, 100, 10, d("2024-01-05"), 2, D("200.00"), D("20.00"), D("10.00"), "COMPLETED", ts("2024-01-03")),
    (1, 101, 11, d("2024-01-10"), 0, D("50.00"), None, D("5.00"), "confirmed", ts("2024-01-04")),
    (1, 102, 10, d("2024-01-20"), 3, D("100.00"), D("10.00"), D("5.00"), "PENDING", ts("2024-01-05")),
    (2, 102, 11, d("2024-01-25"), 3, D("100.00"), D("10.00"), D("5.00"), "CANCELLED", ts("2024-02-03")),
    (2, 103, 10, d("2024-02-10"), 2, D("2.01"), D("0.00"), D("0.00"), "CONFIRMED", ts("2024-02-04")),
    (2, 104, 99, d("2024-02-11"), 1, D("80.00"), D("0.00"), D("0.00"), "PENDING", ts("2024-02-05")),
    (2, 104, 99, d("2024-02-11"), 1, D("80.00"), D("0.00"), D("0.00"), "NO_SHOW", ts("2024-02-06")),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("staging"))
    hosts = [(h, n, s, sh, rr, c, landed(run)) for run, h, n, s, sh, rr, c in HOSTS]
    listings = [
        (lid, hid, "Apartment", "Entire home", "Lyon", "France", 2, 1, D("1.0"), p, c, landed(run))
        for run, lid, hid, p, c in LISTINGS
    ]
    bookings = [(*rest, landed(run)) for run, *rest in BOOKINGS]
    for name, rows in (("hosts", hosts), ("listings", listings), ("bookings", bookings)):
        schema = schemas.with_landed_at(schemas.ENTITIES[name].schema)
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], schemas.CONTROL).write.parquet(f"{folder}/control_table.parquet")
    root = f"{spark.sparkContext.getCheckpointDir()}/golden-{uuid.uuid4().hex[:8]}"
    st = TableStore(spark, root)
    refresh = Refresh(Staging(spark, folder), st)
    first = refresh.run(R1)
    second = refresh.run(R2)
    st.reports = [first, second]
    return st


def key(natural, run):
    import hashlib

    text = f"{natural}-{run.strftime('%Y-%m-%d %H:%M:%S')}" if natural is not None else NULL_PART
    return hashlib.md5(text.encode()).hexdigest()


def test_row_counts(store):
    counts = {t: store.read(t).count() for t in (
        "bronze_hosts", "bronze_listings", "bronze_bookings",
        "silver_hosts", "silver_listings", "silver_bookings",
        "snp_hosts", "snp_listings", "dim_host", "dim_listing", "fct_bookings", "control_table")}
    assert counts == {
        "bronze_hosts": 4, "bronze_listings": 3, "bronze_bookings": 7,
        "silver_hosts": 2, "silver_listings": 2, "silver_bookings": 5,
        "snp_hosts": 3, "snp_listings": 3, "dim_host": 3, "dim_listing": 3,
        "fct_bookings": 5, "control_table": 3,
    }
    for t in ("snp_hosts", "snp_listings"):
        assert store.read(t).where("dbt_valid_to IS NULL").count() == 2
    for t in ("dim_host", "dim_listing"):
        assert store.read(t).where("is_current").count() == 2


def test_pickups_add_up_to_the_revenue_on_the_books(spark, store, monkeypatch):
    monkeypatch.setattr(star.wh, "warehouse", lambda *_: store)
    found = {(r.run_at.month, r.stay_month): r[2:] for r in star.revenue_pickup_by_refresh(spark, "unused").collect()}
    assert found[1, 202401] == (3, D("345.00"), D("345.00"))
    assert found[2, 202401] == (3, D("345.00"), D("0.00"))
    assert found[2, 202402] == (2, D("82.01"), D("82.01"))


def test_count_check_reports_the_dropped_host(store):
    failures = store.reports[1].check_failures
    counts = [(f["table_name"], f["source_count"], f["bronze_count"], f["failures"]) for f in failures
              if f["check_name"] == "count_match"]
    assert counts == [("hosts", 5, 4, 1)]


def test_fact(store):
    rows = {r.booking_id: r for r in store.read("fct_bookings").collect()}
    expected = {
        100: (20240105, None, None, 5, D("230.00"), D("100.00")),
        101: (20240110, key(11, R1), key(1, R1), -1, None, None),
        102: (20240120, key(10, R1), key(1, R1), 6, D("115.00"), D("33.33")),
        103: (20240210, key(10, R2), key(1, R2), 2, D("2.01"), D("1.01")),
        104: (20240211, None, None, 7, D("80.00"), D("80.00")),
    }
    got = {
        b: (r.booking_date_key, r.listing_key, r.host_key, r.booking_status_key, r.total_revenue,
            r.avg_amount_per_night)
        for b, r in rows.items()
    }
    assert got == expected


def test_silver_keeps_frozen_columns(store):
    b = {r.booking_id: r for r in store.read("silver_bookings").collect()}
    assert b[102].listing_id == 10 and b[102].booking_date == d("2024-01-20")
    assert b[102].booking_status == "CANCELLED"
    listing = {r.listing_id: r for r in store.read("silver_listings").collect()}
    assert listing[10].host_id == 1 and listing[10].price_per_night == D("120.00")
