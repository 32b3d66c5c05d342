"""The revenue forecast against what the months really brought."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.plans import changelog, forecast

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 7, 1, tzinfo=UTC)


def revenue_by_month(bookings):
    found = defaultdict(D)
    for b in bookings.collect():
        parts = (b.booking_amount, b.cleaning_fee, b.service_fee)
        if b.listing_id is not None and b.booking_date is not None and None not in parts:
            found[b.listing_id, b.booking_date.year * 100 + b.booking_date.month] += sum(parts)
    return found


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_nearer_to_the_final_revenue_than_the_books(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = forecast.listing_revenue_forecast(spark, folder).collect()
    known = changelog.bookings_as_of(spark, folder, AS_OF)
    books, final = revenue_by_month(known), revenue_by_month(changelog.current_bookings(spark, folder))
    listings = {r.listing_id for r in known.collect()} - {None}
    assert {(r.listing_id, r.stay_month) for r in rows} == {(x, m) for x in listings for m in range(202407, 202413)}
    assert len(rows) == 6 * len(listings) and all(r.on_books == books[r.listing_id, r.stay_month] for r in rows)
    missed, total, by_forecast, by_books = defaultdict(float), 0.0, 0.0, 0.0
    for r in rows:
        actual = float(final[r.listing_id, r.stay_month])
        missed[r.stay_month] += r.forecast - actual
        total += actual
        by_forecast += (r.forecast - actual) ** 2
        by_books += (float(r.on_books) - actual) ** 2
    print(size, sum(map(abs, missed.values())) / total, by_forecast / by_books)
    assert sum(map(abs, missed.values())) <= 0.3 * total
    assert by_forecast < by_books


def test_pickup_is_what_past_months_gained_from_the_same_distance(spark):
    def stay(number, listing, month, landed):
        landed = dt.datetime.fromisoformat(landed).replace(tzinfo=UTC)
        return (number, listing, month, 1, D(60), D(0), D(0), "CONFIRMED", landed, landed)

    rows = [
        stay(1, 1, dt.date(2024, 6, 10), "2024-06-05"),  # heard of within the month of the stay
        stay(2, 1, dt.date(2024, 6, 10), "2024-05-05"),  # one month before
        stay(3, 2, dt.date(2024, 8, 10), "2024-06-20"),
        stay(4, 2, dt.date(2024, 7, 10), "2024-07-20"),  # not known yet
    ]
    bookings = spark.createDataFrame(rows, schemas.with_landed_at(schemas.BOOKINGS))
    found = {(r.listing_id, r.stay_month): (r.on_books, r.forecast) for r in forecast.revenue_forecast(bookings, AS_OF).collect()}
    # 60 of the last six months' revenue came late for July, 120 for August; listing 1 takes (120 + 60) / 240 of it.
    assert found[1, 202407] == (D(0), pytest.approx(10 * 0.75))
    assert found[1, 202408] == (D(0), pytest.approx(20 * 0.75))
    assert found[2, 202408] == (D(60), pytest.approx(60 + 20 * 0.25))
    assert forecast.revenue_forecast(bookings.where(F.lit(False)), AS_OF).isEmpty()
