"""Revenue that each listing can expect in the coming stay months.

Most stays are booked in the last weeks before them, so the books of a future
month hold only part of its revenue. What past months still gained from the
same distance on (their pickup) is shared out among the listings by their
recent revenue and added to what they have on the books.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import functions as lf
from lodgeflow import schemas
from lodgeflow.plans.changelog import AS_OF_DEFAULT, latest_as_of
from lodgeflow.sources.staging import Staging

MONTHS_AHEAD = 6
#: Each month ahead learns its pickup from this many past stay months.
MONTHS_LEARNED = 6
#: A listing's share of the pickup follows its revenue in this many past months.
MONTHS_OF_REVENUE = 12


def known_stays(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings as known at ``as_of``: listing, months from then to the stay, revenue, and when first heard of.

    ``revenue`` is NULL if an amount or fee is.
    """
    visible = bookings.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    first = visible.groupBy("booking_id").agg(F.min("landed_at").alias("first_landed_at"))
    ahead = 12 * F.year("booking_date") + F.month("booking_date") - (12 * as_of.year + as_of.month)
    return (
        latest_as_of(visible, schemas.BOOKING, as_of)
        .where(F.col("listing_id").isNotNull())
        .join(first, "booking_id")
        .select(
            "listing_id",
            ahead.alias("months_ahead"),
            lf.total_revenue("booking_amount", "cleaning_fee", "service_fee").alias("revenue"),
            "first_landed_at",
        )
    )


def _pickup(ahead: int, as_of: dt.datetime) -> Column:
    """Mean revenue that a past stay month gained after the time from which it was ``ahead`` months away."""
    late = F.lit(False)
    for back in range(ahead + 1, ahead + 1 + MONTHS_LEARNED):
        then = F.lit(as_of).cast("timestamp") - F.make_ym_interval(F.lit(0), F.lit(back))
        late = late | ((F.col("months_ahead") == ahead - back) & (F.col("first_landed_at") > then))
    return F.coalesce(F.sum(F.when(late, F.col("revenue"))).cast("double") / MONTHS_LEARNED, F.lit(0.0))


def revenue_forecast(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``on_books`` and ``forecast`` of every known listing for the month of ``as_of`` and the five after it.

    Only rows landed by ``as_of`` are used. Cancelled bookings count, as their
    revenue does on the books. A listing's recent revenue is averaged with that of
    all listings, so a single stay does not make a trend. Without past revenue the
    forecast is what is on the books.
    """
    stays = known_stays(bookings, as_of)
    recent = F.when(F.col("months_ahead").between(-MONTHS_OF_REVENUE, -1), F.col("revenue"))
    booked = [
        F.coalesce(F.sum(F.when(F.col("months_ahead") == m, F.col("revenue"))), F.lit(0)).cast("decimal(24,2)")
        for m in range(MONTHS_AHEAD)
    ]
    learned = stays.agg(
        F.array(*[_pickup(m, as_of) for m in range(MONTHS_AHEAD)]).alias("pickup"),
        F.coalesce(F.sum(recent).cast("double"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("listing_id").alias("listings"),
    ).first()
    average = learned.revenue / max(1, learned.listings)
    share = (F.col("recent") + average) / (2 * learned.revenue) if learned.revenue > 0 else F.lit(0.0)
    first_month = 12 * as_of.year + as_of.month - 1
    months = [
        F.struct(
            F.lit((first_month + m) // 12 * 100 + (first_month + m) % 12 + 1).alias("stay_month"),
            F.col("booked")[m].alias("on_books"),
            (F.col("booked")[m].cast("double") + share * learned.pickup[m]).alias("forecast"),
        )
        for m in range(MONTHS_AHEAD)
    ]
    per_listing = stays.groupBy("listing_id").agg(
        F.array(*booked).alias("booked"), F.coalesce(F.sum(recent).cast("double"), F.lit(0.0)).alias("recent")
    )
    return per_listing.select("listing_id", F.explode(F.array(*months)).alias("m")).select("listing_id", "m.*")


def listing_revenue_forecast(spark: SparkSession, staging_dir: str, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Each listing's expected revenue in the six stay months from ``as_of`` on, for hosts and revenue planning."""
    return revenue_forecast(Staging(spark, staging_dir).bookings, as_of)
