"""Star-schema reports over a few hand-made rows with unknown keys, NULLs and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from lodgeflow.plans import star

DAY = dt.date

TABLES = {
    "dim_listing": (
        "listing_key string, listing_id long, host_id long, room_type string, city string, country string,"
        " price_per_night decimal(12,2)",
        [
            ("l1", 1, 1, "Entire home", "Lyon", "France", D("100.00")),
            ("l1b", 1, 1, "Entire home", "Lyon", "France", D("200.00")),
            ("l2", 2, 2, "Private room", "Rome", "Italy", None),
            ("l3", 3, 2, "Private room", None, None, D("50.00")),
        ],
    ),
    "dim_host": (
        "host_key string, host_id long, host_since date, is_superhost boolean",
        [
            ("h1", 1, DAY(2020, 1, 1), True),
            ("h1b", 1, DAY(2020, 1, 1), False),
            ("h2", 2, None, False),
            ("h3", 3, DAY(2020, 5, 1), None),
        ],
    ),
    "dim_date": (
        "date_key int, full_date date, year int, month_number int, fiscal_year int, is_weekend boolean",
        [
            (20240105, DAY(2024, 1, 5), 2024, 1, 2023, False),
            (20240106, DAY(2024, 1, 6), 2024, 1, 2023, True),
            (20240701, DAY(2024, 7, 1), 2024, 7, 2024, False),
        ],
    ),
    "dim_booking_status": (
        "booking_status_key int, status_category string, is_completed boolean",
        [(1, "Completed", True), (2, "Cancelled", False)],
    ),
    "fct_bookings": (
        "booking_id long, booking_date_key int, listing_key string, host_key string, booking_status_key int,"
        " nights_booked int, total_revenue decimal(12,2), avg_amount_per_night decimal(12,2)",
        [
            (1, 20240105, "l1", "h1", 1, 2, D("200.00"), D("90.00")),
            (2, 20240106, "l1b", "h1b", 2, 3, D("100.00"), None),
            (3, 20240106, "l2", "h2", 1, None, D("300.00"), D("70.00")),
            (4, None, "l3", "h3", -1, 1, None, D("10.00")),  # no stay date, unknown status, no revenue
            (5, 20240701, None, None, 1, 4, D("50.00"), D("12.50")),  # unknown listing and host
        ],
    ),
}


@pytest.fixture
def report(spark, monkeypatch):
    class Tables:
        def read(self, name):
            schema, rows = TABLES[name]
            return spark.createDataFrame(rows, schema)

    monkeypatch.setattr(star.wh, "warehouse", lambda *_: Tables())
    return lambda query, *args: {tuple(r) for r in query(spark, "unused", *args).collect()}


def test_months_keep_bookings_without_a_date(report):
    assert report(star.monthly_revenue_and_nights) == {
        (2024, 1, 3, 2, 5, D("600.00")),
        (2024, 7, 1, 1, 4, D("50.00")),
        (None, None, 1, 0, 1, None),
    }


def test_country_year_and_status(report):
    assert report(star.revenue_by_country_fiscal_year_status) == {
        ("France", 2023, "Completed", 1, 2, D("200.00")),
        ("France", 2023, "Cancelled", 1, 3, D("100.00")),
        ("Italy", 2023, "Completed", 1, None, D("300.00")),
        (None, None, None, 1, 1, None),
        (None, 2024, "Completed", 1, 4, D("50.00")),
    }


def test_cancellations(report):
    assert report(star.cancellation_rate_by_country) == {("France", 2, 1, 0.5), ("Italy", 1, 0, 0.0), (None, 2, 0, 0.0)}


def test_rates_by_room_type(report):
    assert report(star.average_nightly_rate_by_room_type) == {
        ("Entire home", 2, 90.0, 150.0),
        ("Private room", 2, 40.0, 50.0),
        (None, 1, 12.5, None),
    }


def test_hosts_are_ranked_densely_with_ties(report):
    assert report(star.host_revenue_ranking) == {(1, 2, D("300.00"), 1), (2, 1, D("300.00"), 1), (3, 1, None, 2)}


def test_superhost_shares_sum_to_one(report):
    found = report(star.superhost_revenue_share)
    assert {r[:3] for r in found} == {(True, 1, D("200.00")), (False, 2, D("400.00")), (None, 2, D("50.00"))}
    assert sum(r[3] for r in found) == pytest.approx(1)


def test_weekends(report):
    assert report(star.weekend_vs_weekday_bookings) == {(False, 2, 6, 125.0), (True, 2, 3, 200.0), (None, 1, 1, None)}


def test_tenure_counts_a_host_once(report):
    assert report(star.host_tenure_cohorts) == {(2020, 2, 3, D("300.00")), (None, 1, 2, D("350.00"))}


def test_top_listings_per_country(report):
    assert report(star.top_listings_by_revenue_per_country, 1) == {
        ("France", 1, 1, D("300.00")),
        ("Italy", 1, 2, D("300.00")),
        (None, 1, 3, None),
    }


def test_every_day_has_a_row(report):
    assert report(star.daily_booking_counts_with_zero_days, "2024-01-01", "2024-12-31") == {
        (DAY(2024, 1, 5), 1, D("200.00")),
        (DAY(2024, 1, 6), 2, D("400.00")),
        (DAY(2024, 7, 1), 1, D("50.00")),
    }
    assert (DAY(2024, 1, 5), 1, D("200.00")) in report(star.daily_booking_counts_with_zero_days, "2024-01-05", "2024-01-05")
