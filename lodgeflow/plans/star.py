"""Reports over the star schema the quarterly warehouse leaves.

The star is the fact left-joined to its four dimensions, so fact rows
without a match keep NULL attributes:

* dim_listing on ``listing_key`` and dim_host on ``host_key`` (both unique
  keys, so the joins never multiply fact rows; Spark broadcasts or
  shuffles them by their measured size);
* dim_date on ``date_key = booking_date_key`` and the status lookup on
  ``booking_status_key``, both broadcast: their size is fixed by the
  calendar range and the seed, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators.ranking import dense_rank_desc
from lodgeflow.plans import warehouse as wh
from lodgeflow.session import shared_dir


def star(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Fact rows with the attributes of their listing, host, date and status."""
    store = wh.warehouse(spark, staging_dir)
    fact = store.read("fct_bookings")
    listing = store.read("dim_listing").select(
        F.col("listing_key").alias("_l_key"),
        F.col("listing_id").alias("l_listing_id"),
        F.col("host_id").alias("l_host_id"),
        "room_type",
        "city",
        "country",
        "price_per_night",
    )
    host = store.read("dim_host").select(
        F.col("host_key").alias("_h_key"),
        F.col("host_id").alias("h_host_id"),
        "host_since",
        "is_superhost",
    )
    date = store.read("dim_date").select(
        F.col("date_key").alias("_d_key"), "full_date", "year", "month_number", "fiscal_year", "is_weekend"
    )
    status = store.read("dim_booking_status").select(
        F.col("booking_status_key").alias("_s_key"), "status_category", "is_completed"
    )
    out = fact.join(listing, fact["listing_key"] == listing["_l_key"], "left")
    out = out.join(host, out["host_key"] == host["_h_key"], "left")
    out = out.join(F.broadcast(date), out["booking_date_key"] == date["_d_key"], "left")
    out = out.join(F.broadcast(status), out["booking_status_key"] == status["_s_key"], "left")
    return out.drop("_l_key", "_h_key", "_d_key", "_s_key")


def _sum_money(col: str) -> F.Column:
    return F.sum(col).cast("decimal(24,2)")


def revenue_by_country_fiscal_year_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings, nights and revenue by listing country, fiscal year and status category."""
    s = star(spark, staging_dir)
    return s.groupBy("country", "fiscal_year", "status_category").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("nights_booked").cast("bigint").alias("nights"),
        _sum_money("total_revenue").alias("revenue"),
    )


def average_nightly_rate_by_room_type(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Average realised nightly amount and list price per room type."""
    s = star(spark, staging_dir)
    return s.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(F.col("avg_amount_per_night").cast("double")).alias("avg_amount_per_night"),
        F.avg(F.col("price_per_night").cast("double")).alias("avg_list_price"),
    )


def cancellation_rate_by_country(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Share of fact rows in the Cancelled status category, per listing country."""
    s = star(spark, staging_dir)
    return s.groupBy("country").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status_category") == "Cancelled").alias("cancelled"),
    ).select(
        "country",
        "bookings",
        "cancelled",
        (F.col("cancelled").cast("double") / F.col("bookings").cast("double")).alias("cancellation_rate"),
    )


def daily_booking_counts_with_zero_days(
    spark: SparkSession, staging_dir: str, first: str = "2023-01-01", last: str = "2025-12-31"
) -> DataFrame:
    """Bookings and revenue per stay start day, every calendar day shown."""
    store = wh.warehouse(spark, staging_dir)
    days = store.read("dim_date").where(F.col("full_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    fact = store.read("fct_bookings").where(
        F.col("booking_date_key").between(
            int(first.replace("-", "")), int(last.replace("-", ""))
        )
    )
    per_day = fact.groupBy("booking_date_key").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_revenue").alias("revenue")
    )
    joined = days.join(per_day, days["date_key"] == per_day["booking_date_key"], "left")
    return joined.select(
        "full_date",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"),
    )


def host_revenue_ranking(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every host with fact rows, ranked by the revenue attributed to them.

    The dense rank is global; it is computed over range partitions of the
    distinct revenues (see ``dense_rank_desc``), so no single task holds all
    hosts.
    """
    s = star(spark, staging_dir).where(F.col("h_host_id").isNotNull())
    per_host = s.groupBy(F.col("h_host_id").alias("host_id")).agg(
        F.count(F.lit(1)).alias("bookings"), _sum_money("total_revenue").alias("revenue")
    )
    shared_dir(spark)
    ranked = dense_rank_desc(per_host.checkpoint(), "revenue", "revenue_rank")
    return ranked.select("host_id", "bookings", "revenue", "revenue_rank")


def host_tenure_cohorts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Hosts, bookings and revenue by the year the attributed host joined."""
    s = star(spark, staging_dir)
    return s.groupBy(F.year("host_since").alias("host_since_year")).agg(
        F.countDistinct("h_host_id").alias("hosts"),
        F.count(F.lit(1)).alias("bookings"),
        _sum_money("total_revenue").alias("revenue"),
    )


def monthly_revenue_and_nights(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings, completed bookings, nights and revenue per stay month.

    Bookings without a known stay date form a group of their own, with NULLs.
    """
    s = star(spark, staging_dir)
    return s.groupBy("year", "month_number").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("is_completed")).alias("completed_bookings"),
        F.sum("nights_booked").cast("bigint").alias("nights"),
        _sum_money("total_revenue").alias("revenue"),
    )


def superhost_revenue_share(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue share of superhosts, other hosts and unknown hosts."""
    s = star(spark, staging_dir)
    per_group = s.groupBy("is_superhost").agg(
        F.count(F.lit(1)).alias("bookings"), _sum_money("total_revenue").alias("revenue")
    )
    # At most three group rows are left to sum.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1))).cast("double")
    share = F.try_divide(F.col("revenue").cast("double"), total)
    return per_group.select("is_superhost", "bookings", "revenue", share.alias("revenue_share"))


def top_listings_by_revenue_per_country(spark: SparkSession, staging_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` listings by fact revenue within each listing country.

    ``row_number() <= top`` per country lets Spark keep only ``top`` rows per
    country and partition before the shuffle (partial window group limit),
    so a country holding a third of all listings stays cheap.
    """
    s = star(spark, staging_dir).where(F.col("l_listing_id").isNotNull())
    per_listing = s.groupBy("country", F.col("l_listing_id").alias("listing_id")).agg(
        _sum_money("total_revenue").alias("revenue")
    )
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), F.col("listing_id").asc())
    ranked = per_listing.withColumn("listing_rank", F.row_number().over(w)).where(F.col("listing_rank") <= top)
    return ranked.select("country", F.col("listing_rank").cast("int"), "listing_id", "revenue")


def weekend_vs_weekday_bookings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Stays starting on weekends against weekdays: bookings, nights, mean revenue."""
    s = star(spark, staging_dir)
    return s.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("nights_booked").cast("bigint").alias("nights"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_total_revenue"),
    )


def revenue_pickup_by_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Revenue on the books per stay month after each run, and what the run added to it.

    Every run's version of the fact is still stored, so each is summed as it
    stood then. Bookings without a stay date form a month of their own.
    """
    store = wh.warehouse(spark, staging_dir)
    months = None
    for entry in store.history("fct_bookings"):
        one = (
            store.read_version(entry)
            .groupBy(F.floor(F.col("booking_date_key") / 100).cast("int").alias("stay_month"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.coalesce(_sum_money("total_revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"))
            .select(F.lit(entry.run_at).cast("timestamp").alias("run_at"), "*")
        )
        months = one if months is None else months.unionByName(one)
    before = F.lag("revenue", 1).over(Window.partitionBy("stay_month").orderBy("run_at"))
    return months.withColumn("pickup", (F.col("revenue") - F.coalesce(before, F.lit(0))).cast("decimal(24,2)"))
