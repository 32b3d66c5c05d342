"""Change-log reports over a few made-up versions of hosts, listings and bookings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.plans import changelog, models, profiles

UTC = dt.timezone.utc


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=UTC)


def listing(lid, host, price, day, city="Lyon", country="France"):
    price = None if price is None else D(price)
    return (lid, host, "House", "Entire home", city, country, 2, 1, D("1.0"), price, ts(day), ts("2024-12-01"))


def booking(bid, lid, stay, nights, amount, status, day):
    stay = None if stay is None else dt.date.fromisoformat(stay)
    return (bid, lid, stay, nights, D(amount), D("1.00"), D("2.00"), status, ts(day), ts("2024-12-01"))


ROWS = {
    "hosts": [
        (1, "Ada", dt.date(2020, 1, 1), False, 90, ts("2024-01-01"), ts("2024-12-01")),
        (1, "Ada", dt.date(2020, 1, 1), True, 90, ts("2024-04-02"), ts("2024-12-01")),
        (1, "Ada", dt.date(2020, 1, 1), None, 90, ts("2024-05-02"), ts("2024-12-01")),
        (2, "Bo", dt.date(2021, 1, 1), True, 50, ts("2024-01-01"), ts("2024-12-01")),
        (2, "Bo", dt.date(2021, 1, 1), False, 50, ts("2024-05-01"), ts("2024-12-01")),
    ],
    "listings": [
        listing(10, 1, "100.00", "2024-01-01"),
        listing(10, 2, "150.00", "2024-03-01", country=" FRANCE"),
        listing(11, 2, None, "2024-01-01"),
        listing(11, 3, "80.00", "2024-02-01"),
        listing(12, 7, "0.00", "2024-01-01", "Rome", "Italy"),
        listing(12, 7, "10.00", "2024-06-01", "Rome", "Italy"),
    ],
    "bookings": [
        booking(100, 10, "2024-03-10", 2, "180.00", "PENDING", "2024-02-01"),
        booking(100, 10, "2024-03-10", 2, "180.00", "COMPLETED", "2024-02-10"),
        booking(101, 10, "2024-03-01", 1, "150.00", "cancelled ", "2024-03-01"),  # on the border of two versions
        booking(102, 12, "2023-12-31", 1, "5.00", "CONFIRMED", "2023-12-01"),  # before any version
        booking(103, 99, None, 1, "5.00", None, "2024-02-01"),  # unknown listing, no stay date
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("staging"))
    for name, rows in ROWS.items():
        schema = schemas.with_landed_at(schemas.ENTITIES[name].schema)
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture
def report(spark, folder):
    return lambda query, *columns: {tuple(r) for r in query(spark, folder).select(*columns).collect()}


def test_listing_in_effect_when_booked(report):
    assert report(changelog.booking_listing_asof, "booking_id", "host_id", "price_per_night") == {
        (100, 1, D("100.00")),
        (101, 2, D("150.00")),
        (102, None, None),
        (103, None, None),
    }


def test_host_through_the_current_owner(report):
    found = report(
        changelog.booking_host_via_current_owner,
        "booking_id", "current_host_id", "host_id_at_booking", F.col("host_valid_from").isNotNull(), "ownership_changed",
    )
    assert found == {
        (100, 2, 2, True, False),
        (101, 2, 2, True, False),
        (102, 7, None, False, False),
        (103, None, None, False, False),
    }


def test_price_history(report):
    assert report(changelog.listing_price_history, "listing_id", "previous_price", "price_change", "change_pct") == {
        (10, None, None, None),
        (10, D("100.00"), D("50.00"), 50.0),
        (11, None, None, None),
        (12, None, None, None),
        (12, D("0.00"), D("10.00"), None),
    }


def test_price_realisation(report):
    assert report(changelog.price_realization_by_city, "country", "city", "bookings", "realization") == {
        ("France", "Lyon", 1, 0.9),
        (" FRANCE", "Lyon", 1, 1.0),
    }


def test_superhost_transitions_skip_unknown_badges(report):
    assert report(changelog.superhost_transitions_by_quarter, "year", "quarter", "gained", "lost") == {(2024, 2, 1, 1)}


def test_owners_linked_by_transfers(report):
    assert report(changelog.host_transfer_groups, "host_id", "group_id", "group_size") == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def test_country_months_join_spellings(report):
    found = report(changelog.revenue_by_country_month_current, "country_key", "year", "month", "bookings")
    assert {r[1:] for r in found} == {(2024, 3, 2), (2023, 12, 1)} and len(found) == 2


def test_occupancy_puts_each_night_in_its_own_month(report):
    # The cancelled stay of listing 10 and the stay without a date do not count.
    assert report(changelog.listing_occupancy_by_month, "*") == {(10, 2024, 3, 2, 2, 1, 2 / 31), (12, 2023, 12, 1, 1, 1, 1 / 31)}


def test_heavy_hitters_and_distinct_listings(report):
    assert report(profiles.approx_heavy_hitter_listings, "listing_id", "est_rows") == {(10, 3), (12, 1), (99, 1)}
    assert report(profiles.approx_distinct_listings_booked_by_month, "year", "month", "approx_listings") == {
        (2024, 3, 1),
        (2023, 12, 1),
    }


def test_amount_quantiles(report):
    assert report(profiles.approx_booking_amount_quantiles_by_year, "year", "p50", "p99") == {
        (2024, D("150.00"), D("180.00")),
        (2023, D("5.00"), D("5.00")),
    }


def test_a_city_with_free_listings_only_has_no_realization(spark, tmp_path):
    rows = {**ROWS, "listings": [listing(10, 1, "0.00", "2024-01-01", "Oslo")], "bookings": ROWS["bookings"][:1]}
    for name, table in rows.items():
        spark.createDataFrame(table, schemas.with_landed_at(schemas.ENTITIES[name].schema)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in changelog.price_realization_by_city(spark, str(tmp_path)).collect()] == [("France", "Oslo", 1, None)]


def test_gaps_are_the_free_nights_between_stays(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    taken = {}
    for r in changelog._stays(spark, path).collect():
        nights = (r.booking_date + dt.timedelta(days=n) for n in range(r.nights_booked))
        taken.setdefault(r.listing_id, set()).update(nights)
    expected = set()
    for lid, nights in taken.items():
        nights = sorted(nights)
        for a, b in zip(nights, nights[1:]):
            if (b - a).days > 1:
                expected.add((lid, a + dt.timedelta(days=1), b, (b - a).days - 1))
    found = [tuple(r) for r in changelog.listing_free_gaps(spark, path).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_nearest_version_equals_a_search_over_all(spark, data_dir, folder):
    for path in (folder, f"{data_dir}/sf0.001"):
        versions = {}
        for v in changelog.listing_history(spark, path).collect():
            versions.setdefault(v.listing_id, []).append(v)
        found = changelog.booking_nearest_listing_version(spark, path).collect()
        assert len(found) == changelog.current_bookings(spark, path).count()
        for b in found:
            near = min(versions.get(b.listing_id, []), key=lambda v: (abs(v.valid_from - b.created_at), v.valid_from), default=None)
            expected = (near.valid_from, near.host_id, near.price_per_night) if near else (None, None, None)
            assert b[3:6] == expected
            assert b.direction == (near and ("before" if near.valid_from <= b.created_at else "after"))


def test_equally_near_versions_give_the_earlier(spark, tmp_path):
    rows = {**ROWS, "listings": [listing(10, 1, "1.00", "2024-01-01"), listing(10, 2, "2.00", "2024-01-03")]}
    rows["bookings"] = [booking(1, 10, "2024-03-10", 2, "1.00", "PENDING", "2024-01-02")]
    for name, table in rows.items():
        spark.createDataFrame(table, schemas.with_landed_at(schemas.ENTITIES[name].schema)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [r.host_id for r in changelog.booking_nearest_listing_version(spark, str(tmp_path)).collect()] == [1]


def test_hot_listing_is_split(spark, folder):
    """One listing with most bookings goes to several tasks of the history join."""
    tight = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in tight}
    try:
        for k, v in tight.items():
            spark.conf.set(k, v)
        at = F.timestamp_seconds(F.lit(ts("2024-02-01").timestamp()))
        facts = spark.range(0, 40_000, 1, 8).select(
            F.when(F.col("id") % 4 > 0, 10).otherwise(F.col("id")).alias("listing_id"), F.sha2(F.col("id").cast("string"), 256).alias("x")
        )
        history = changelog.listing_history(spark, folder)
        joined = changelog._versions_at(facts, history, "listing_id", "listing_id", at, {"host_id": "host_id"})
        assert joined.where("host_id = 1").count() == 30_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_open_bookings_are_scored_once_after_an_observation(spark, data_dir):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5
    path = f"{data_dir}/sf0.001"
    found = models.booking_cancellation_propensity(spark, path).collect()
    statuses = changelog.current_bookings(spark, path).select("booking_id", F.upper(F.trim("booking_status")).alias("s"))
    still_open = statuses.where(F.col("s").isin(*models.OPEN_STATUSES)).collect()
    assert sorted(r.booking_id for r in found) == sorted(r.booking_id for r in still_open)
    assert all(0 <= r.cancel_probability <= 1 for r in found)
