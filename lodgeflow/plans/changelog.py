"""Queries straight over the staging change logs.

* bookings as known at a past time, and the current bookings;
* host and listing history rebuilt from ``created_at`` (not load time);
* point-in-time views of bookings against those histories;
* owner-transfer groups of hosts.

Every function takes ``(spark, staging_dir)`` first and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow import functions as lf
from lodgeflow import schemas
from lodgeflow.functions.text import CANCELLED_STATUSES
from lodgeflow.operators.bitemporal import bitemporal_history
from lodgeflow.operators.components import connected_components
from lodgeflow.operators.dedup import dedup_latest
from lodgeflow.operators.joins import in_interval
from lodgeflow.operators.scd2 import history_from_changes
from lodgeflow.session import shared_dir
from lodgeflow.sources.staging import Staging

UTC = dt.timezone.utc
# Default point in time of ``bookings_as_of``.
AS_OF_DEFAULT = dt.datetime(2024, 7, 1, tzinfo=UTC)
# Every staging row has landed by then: the as-of view is the current state.
CURRENT = dt.datetime(2025, 4, 1, tzinfo=UTC)

HOST_ATTRIBUTES = ["host_name", "host_since", "is_superhost", "response_rate"]
LISTING_ATTRIBUTES = schemas.LISTING.attributes


def latest_as_of(
    changes: DataFrame, entity: schemas.Entity, as_of, landed_first: bool = True
) -> DataFrame:
    """Each key's newest version among rows landed by ``as_of``.

    Newest = greatest ``created_at``, then ``landed_at``, then the other
    columns in table order, each descending with NULLs last (with
    ``landed_first=False``, ``landed_at`` comes last, in its table place).
    Rows with a NULL key or ``created_at`` are ignored.
    """
    visible = changes.where(
        (F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
        & F.col(entity.key).isNotNull()
        & F.col("created_at").isNotNull()
    )
    others = [c for c in entity.columns if c not in (entity.key, "created_at")]
    order = ["created_at", "landed_at", *others] if landed_first else ["created_at", *others, "landed_at"]
    return dedup_latest(visible, [entity.key], order)


def bookings_as_of(spark: SparkSession, staging_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Each booking as it was known at ``as_of``: its newest landed version."""
    staging = Staging(spark, staging_dir)
    return latest_as_of(staging.bookings, schemas.BOOKING, as_of).select(*schemas.BOOKING.columns)


def current_bookings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The newest version of every booking (all rows visible)."""
    return bookings_as_of(spark, staging_dir, CURRENT)


def booking_revenue_measures(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Total with fees and amount per night of each current booking."""
    b = current_bookings(spark, staging_dir)
    return b.select(
        "booking_id",
        lf.total_revenue("booking_amount", "cleaning_fee", "service_fee").alias("total_revenue"),
        lf.per_night("booking_amount", "nights_booked").alias("avg_amount_per_night"),
    )


def _stays(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current bookings that take nights of a listing: cancelled ones do not."""
    status = lf.normalise_status("booking_status")
    return current_bookings(spark, staging_dir).where(
        F.col("listing_id").isNotNull()
        & F.col("booking_date").isNotNull()
        & (F.col("nights_booked") > 0)
        & ~F.coalesce(status.isin(*CANCELLED_STATUSES), F.lit(False))
    )


def listing_free_gaps(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Free nights between the stays of a listing, as ranges that end before ``free_to``.

    Stays are reduced to the latest end per listing and first night within each
    task, so the window sees at most one row per calendar day of a listing,
    however many bookings it has. A gap opens where a stay begins after the
    latest end of all stays before it.
    """
    ends = F.date_add("booking_date", F.col("nights_booked"))
    starts = _stays(spark, staging_dir).groupBy("listing_id", F.col("booking_date").alias("free_to")).agg(F.max(ends).alias("ends"))
    earlier = Window.partitionBy("listing_id").orderBy("free_to").rowsBetween(Window.unboundedPreceding, -1)
    return (
        starts.withColumn("free_from", F.max("ends").over(earlier))
        .where("free_from < free_to")
        .select("listing_id", "free_from", "free_to", F.datediff("free_to", "free_from").alias("free_nights"))
    )


def listing_occupancy_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Nights sold, nights with guests and the most overlapping stays, per listing and month.

    Every night belongs to the month of its own date. Counts per listing and
    date are summed within each task first, so a listing with very many
    bookings stays cheap.
    """
    stays = _stays(spark, staging_dir)
    last_night = F.date_add("booking_date", F.col("nights_booked") - 1)
    nights = stays.select("listing_id", F.explode(F.sequence("booking_date", last_night)).alias("night"))
    taken = nights.groupBy("listing_id", "night").agg(F.count(F.lit(1)).alias("stays"))
    return taken.groupBy("listing_id", F.year("night").alias("year"), F.month("night").alias("month")).agg(
        F.sum("stays").alias("booked_nights"),
        F.count(F.lit(1)).alias("occupied_nights"),
        F.max("stays").alias("peak_stays"),
        (F.count(F.lit(1)) / F.dayofmonth(F.last_day(F.min("night")))).alias("occupancy"),
    )


# -- histories -----------------------------------------------------------------
def host_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type-2 host history from the change log, validity from ``created_at``."""
    hosts = Staging(spark, staging_dir).hosts
    return history_from_changes(hosts, "host_id", HOST_ATTRIBUTES)


def listing_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type-2 listing history from the change log, validity from ``created_at``."""
    listings = Staging(spark, staging_dir).listings
    return history_from_changes(listings, "listing_id", LISTING_ATTRIBUTES)


def listing_history_bitemporal(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Listing versions with the span in which the warehouse knew them, to explain or repeat past reports."""
    listings = Staging(spark, staging_dir).listings
    return bitemporal_history(listings, "listing_id", LISTING_ATTRIBUTES)


def listing_price_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each listing version's price against the version before it."""
    h = listing_history(spark, staging_dir)
    prev = F.lag("price_per_night").over(Window.partitionBy("listing_id").orderBy("valid_from"))
    with_prev = h.select("listing_id", "valid_from", "price_per_night", prev.alias("previous_price"))
    change = (F.col("price_per_night") - F.col("previous_price")).cast("decimal(13,2)")
    pct = F.when(
        F.col("previous_price") != 0,
        F.lit(100.0) * change.cast("double") / F.col("previous_price").cast("double"),
    )
    return with_prev.select(
        "listing_id",
        "valid_from",
        "price_per_night",
        "previous_price",
        change.alias("price_change"),
        pct.alias("change_pct"),
    )


def host_portfolio_size(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current listings and distinct (normalised) countries per owner."""
    current = listing_history(spark, staging_dir).where("is_current")
    return (
        current.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct(lf.normalise_key("country")).alias("countries"),
        )
    )


def listings_without_host(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current listings whose owner never appears in hosts, per missing host."""
    staging = Staging(spark, staging_dir)
    current = listing_history(spark, staging_dir).where("is_current AND host_id IS NOT NULL")
    known = staging.hosts.where(F.col("host_id").isNotNull()).select("host_id").distinct()
    return (
        current.join(known, "host_id", "left_anti")
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def superhost_transitions_by_quarter(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Hosts gaining and losing the superhost badge, per quarter of the change."""
    h = host_history(spark, staging_dir)
    prev = F.lag("is_superhost").over(Window.partitionBy("host_id").orderBy("valid_from"))
    steps = h.select("valid_from", "is_superhost", prev.alias("was")).where(
        F.col("was").isNotNull() & F.col("is_superhost").isNotNull() & (F.col("was") != F.col("is_superhost"))
    )
    return steps.groupBy(
        F.year("valid_from").alias("year"), F.quarter("valid_from").alias("quarter")
    ).agg(
        F.count_if(F.col("is_superhost")).alias("gained"),
        F.count_if(~F.col("is_superhost")).alias("lost"),
    )


# -- bookings against history ----------------------------------------------------
def _versions_at(
    facts: DataFrame, history: DataFrame, fact_key: str, key: str, at, take: dict[str, str]
) -> DataFrame:
    """Left join facts to the history version of ``key`` valid at ``at``.

    The history is settled first. Both sides then meet in a shuffle of their
    own, which adaptive execution can split where one key has very many facts.
    """
    shared_dir(history.sparkSession)
    h = history.select(
        F.col(key).alias("_h_key"),
        F.col("valid_from").alias("_h_from"),
        F.col("valid_to").alias("_h_to"),
        *[F.col(c).alias(n) for c, n in take.items()],
    ).checkpoint()
    f = facts.withColumn("_h_at", at)
    cond = (f[fact_key] == h["_h_key"]) & in_interval(f["_h_at"], h["_h_from"], h["_h_to"])
    return f.join(h, cond, "left").drop("_h_key", "_h_from", "_h_to", "_h_at")


def booking_listing_asof(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each current booking with the listing version in effect when it was made."""
    b = current_bookings(spark, staging_dir).select("booking_id", "listing_id", "created_at")
    joined = _versions_at(
        b,
        listing_history(spark, staging_dir),
        "listing_id",
        "listing_id",
        F.col("created_at"),
        {"valid_from": "listing_valid_from", "host_id": "host_id", "price_per_night": "price_per_night"},
    )
    return joined.select(
        "booking_id", "listing_id", "created_at", "listing_valid_from", "host_id", "price_per_night"
    )


def booking_nearest_listing_version(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each current booking with the listing version that began nearest to it, before or after.

    A version is the nearest for all times between the midpoints to its
    neighbours, so the search is a join on the listing and one interval. Times
    are doubled, in microseconds, to keep the midpoints exact; on a midpoint the
    earlier version wins.
    """
    history = listing_history(spark, staging_dir)
    by_listing = Window.partitionBy("listing_id").orderBy("valid_from")
    began = F.unix_micros("valid_from")
    nearest = history.select(
        "listing_id",
        "host_id",
        "price_per_night",
        F.col("valid_from").alias("listing_valid_from"),
        F.coalesce(F.lag(began).over(by_listing) + began + 1, F.lit(-(2**63)).cast("long")).alias("valid_from"),
        (F.lead(began).over(by_listing) + began + 1).alias("valid_to"),
    )
    taken = ["listing_valid_from", "host_id", "price_per_night"]
    joined = _versions_at(
        current_bookings(spark, staging_dir).select("booking_id", "listing_id", "created_at"),
        nearest,
        "listing_id",
        "listing_id",
        2 * F.unix_micros("created_at"),
        {c: c for c in taken},
    )
    direction = F.when(F.col("listing_valid_from") <= F.col("created_at"), "before").when(
        F.col("listing_valid_from") > F.col("created_at"), "after"
    )
    return joined.select("booking_id", "listing_id", "created_at", *taken, direction.alias("direction"))


def price_realization_by_city(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Paid amount against list price x nights, per (country, city) of the version; NULL if all list prices are 0."""
    b = current_bookings(spark, staging_dir).select(
        "booking_id", "listing_id", "created_at", "booking_amount", "nights_booked"
    )
    joined = _versions_at(
        b,
        listing_history(spark, staging_dir),
        "listing_id",
        "listing_id",
        F.col("created_at"),
        {"price_per_night": "price_per_night", "city": "city", "country": "country"},
    )
    pairs = joined.where(
        F.col("booking_amount").isNotNull()
        & F.col("price_per_night").isNotNull()
        & F.col("nights_booked").isNotNull()
        & (F.col("nights_booked") > 0)
    )
    return pairs.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.try_divide(
            F.sum("booking_amount").cast("double"),
            F.sum(F.col("price_per_night") * F.col("nights_booked")).cast("double"),
        ).alias("realization"),
    )


def revenue_by_country_month_current(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly bookings, cancellations and revenue per normalised country.

    Each current booking is placed by the listing version valid on its stay
    date (midnight UTC).
    """
    b = current_bookings(spark, staging_dir).where(F.col("booking_date").isNotNull())
    joined = _versions_at(
        b,
        listing_history(spark, staging_dir),
        "listing_id",
        "listing_id",
        F.col("booking_date").cast("timestamp"),
        {"country": "_country"},
    )
    revenue = F.col("booking_amount") + F.col("cleaning_fee") + F.col("service_fee")
    return joined.groupBy(
        lf.normalise_key("_country").alias("country_key"),
        F.year("booking_date").alias("year"),
        F.month("booking_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(lf.normalise_status("booking_status").isin(*CANCELLED_STATUSES)).alias("cancelled"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
    )


def booking_host_via_current_owner(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each booking's host resolved as the fact does, next to the owner at the stay date."""
    b = current_bookings(spark, staging_dir).select("booking_id", "listing_id", "booking_date")
    listings = listing_history(spark, staging_dir)
    hosts = host_history(spark, staging_dir)
    at = F.col("booking_date").cast("timestamp")
    current_owner = listings.where("is_current").select(
        F.col("listing_id").alias("_cur_listing"), F.col("host_id").alias("current_host_id")
    )
    with_current = b.join(current_owner, b["listing_id"] == current_owner["_cur_listing"], "left").drop(
        "_cur_listing"
    )
    with_then = _versions_at(
        with_current, listings, "listing_id", "listing_id", at, {"host_id": "host_id_at_booking"}
    )
    with_host = _versions_at(
        with_then, hosts, "current_host_id", "host_id", at, {"valid_from": "host_valid_from"}
    )
    changed = F.coalesce(
        F.col("current_host_id").isNotNull()
        & F.col("host_id_at_booking").isNotNull()
        & (F.col("current_host_id") != F.col("host_id_at_booking")),
        F.lit(False),
    )
    return with_host.select(
        "booking_id",
        "listing_id",
        "booking_date",
        "current_host_id",
        "host_id_at_booking",
        "host_valid_from",
        changed.alias("ownership_changed"),
    )


def host_transfer_groups(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Hosts linked through listings that changed owner, as connected components.

    Each listing links its owners to its smallest owner (a star, never all
    pairs), so edges grow with owner changes, not with their square.
    """
    listings = Staging(spark, staging_dir).listings.where(
        F.col("listing_id").isNotNull() & F.col("host_id").isNotNull()
    )
    owners = listings.select("listing_id", "host_id").distinct()
    first = owners.groupBy("listing_id").agg(F.min("host_id").alias("hub"))
    edges = owners.join(first, "listing_id").where(F.col("host_id") != F.col("hub"))
    labels = connected_components(edges, "host_id", "hub")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("host_id"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("bigint").alias("group_size"),
    )


def history_by_runs(
    sources: list[tuple[dt.datetime, DataFrame]],
    key: str,
    check_columns: list[str],
    columns: list[str],
) -> DataFrame:
    """Type-2 history from a sequence of full source states, one per run.

    Each state is compared with the open versions at its run: new or
    returning keys open a version, a change in ``check_columns`` closes the
    open version and opens one, a key missing from the state closes its
    version. Each run's history is checkpointed, so the plan does not grow
    with the number of runs. Returns ``columns`` plus ``valid_from`` and
    ``valid_to``.
    """
    from lodgeflow.operators.scd2 import scd2_check
    from lodgeflow.session import shared_dir

    history = None
    for run_at, state in sources:
        shared_dir(state.sparkSession)
        history = scd2_check(history, state.select(*columns), key, check_columns, run_at, True).checkpoint()
    return history.select(
        *columns, F.col("dbt_valid_from").alias("valid_from"), F.col("dbt_valid_to").alias("valid_to")
    )


# -- the same queries in plain SQL (DuckDB, staging tables as views) --------------------
BOOKINGS_AS_OF_SQL = """
SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee,
       service_fee, booking_status, created_at
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY booking_id
    ORDER BY created_at DESC NULLS LAST, landed_at DESC NULLS LAST, listing_id DESC NULLS LAST,
             booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
             booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST,
             service_fee DESC NULLS LAST, booking_status DESC NULLS LAST) AS rn
  FROM bookings
  WHERE landed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND booking_id IS NOT NULL AND created_at IS NOT NULL) AS ranked
WHERE rn = 1
"""

# Half-up rounding in exact integer cents (a floating-point division would
# round 2.01 / 2 to 1.00).
BOOKING_REVENUE_MEASURES_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY booking_id
      ORDER BY created_at DESC NULLS LAST, landed_at DESC NULLS LAST, listing_id DESC NULLS LAST,
               booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
               booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST,
               service_fee DESC NULLS LAST, booking_status DESC NULLS LAST) AS rn
    FROM bookings WHERE booking_id IS NOT NULL AND created_at IS NOT NULL) AS r
  WHERE rn = 1),
c AS (SELECT *, CAST(ROUND(booking_amount * 100) AS BIGINT) AS cents FROM cur)
SELECT booking_id,
       CAST(booking_amount + cleaning_fee + service_fee AS DECIMAL(14, 2)) AS total_revenue,
       CAST(CAST(CASE WHEN nights_booked IS NULL OR nights_booked = 0 OR cents IS NULL THEN NULL
                      WHEN cents >= 0 THEN (2 * cents + nights_booked) // (2 * nights_booked)
                      ELSE -((-2 * cents + nights_booked) // (2 * nights_booked)) END
                 AS DECIMAL(18, 0)) / 100 AS DECIMAL(13, 2)) AS avg_amount_per_night
FROM c
"""

HOST_HISTORY_FROM_CHANGES_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT host_id, host_name, host_since, is_superhost, response_rate, created_at,
           ROW_NUMBER() OVER (PARTITION BY host_id, created_at
                              ORDER BY host_name DESC NULLS LAST, host_since DESC NULLS LAST,
                                       is_superhost DESC NULLS LAST,
                                       response_rate DESC NULLS LAST) AS rn
    FROM hosts WHERE host_id IS NOT NULL AND created_at IS NOT NULL) AS r
  WHERE rn = 1),
marked AS (
  SELECT *, LAG(created_at) OVER w IS NULL
         OR (host_name IS DISTINCT FROM LAG(host_name) OVER w)
         OR (host_since IS DISTINCT FROM LAG(host_since) OVER w)
         OR (is_superhost IS DISTINCT FROM LAG(is_superhost) OVER w)
         OR (response_rate IS DISTINCT FROM LAG(response_rate) OVER w) AS opens
  FROM kept WINDOW w AS (PARTITION BY host_id ORDER BY created_at))
SELECT host_id, host_name, host_since, is_superhost, response_rate, created_at AS valid_from,
       LEAD(created_at) OVER (PARTITION BY host_id ORDER BY created_at) AS valid_to,
       LEAD(created_at) OVER (PARTITION BY host_id ORDER BY created_at) IS NULL AS is_current
FROM marked WHERE opens
"""

LISTING_HISTORY_FROM_CHANGES_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms,
           bathrooms, price_per_night, created_at,
           ROW_NUMBER() OVER (PARTITION BY listing_id, created_at
                              ORDER BY host_id DESC NULLS LAST, property_type DESC NULLS LAST,
                                       room_type DESC NULLS LAST, city DESC NULLS LAST,
                                       country DESC NULLS LAST, accommodates DESC NULLS LAST,
                                       bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST,
                                       price_per_night DESC NULLS LAST) AS rn
    FROM listings WHERE listing_id IS NOT NULL AND created_at IS NOT NULL) AS r
  WHERE rn = 1),
marked AS (
  SELECT *, LAG(created_at) OVER w IS NULL
         OR (host_id IS DISTINCT FROM LAG(host_id) OVER w)
         OR (property_type IS DISTINCT FROM LAG(property_type) OVER w)
         OR (room_type IS DISTINCT FROM LAG(room_type) OVER w)
         OR (city IS DISTINCT FROM LAG(city) OVER w)
         OR (country IS DISTINCT FROM LAG(country) OVER w)
         OR (accommodates IS DISTINCT FROM LAG(accommodates) OVER w)
         OR (bedrooms IS DISTINCT FROM LAG(bedrooms) OVER w)
         OR (bathrooms IS DISTINCT FROM LAG(bathrooms) OVER w)
         OR (price_per_night IS DISTINCT FROM LAG(price_per_night) OVER w) AS opens
  FROM kept WINDOW w AS (PARTITION BY listing_id ORDER BY created_at))
SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms,
       bathrooms, price_per_night, created_at AS valid_from,
       LEAD(created_at) OVER (PARTITION BY listing_id ORDER BY created_at) AS valid_to,
       LEAD(created_at) OVER (PARTITION BY listing_id ORDER BY created_at) IS NULL AS is_current
FROM marked WHERE opens
"""

LISTINGS_WITHOUT_HOST_SQL = f"""
WITH h AS ({LISTING_HISTORY_FROM_CHANGES_SQL})
SELECT host_id, COUNT(*) AS listings FROM h
WHERE is_current AND host_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hosts WHERE hosts.host_id = h.host_id)
GROUP BY host_id
"""

HOST_PORTFOLIO_SIZE_SQL = f"""
WITH h AS ({LISTING_HISTORY_FROM_CHANGES_SQL})
SELECT host_id, COUNT(*) AS listings, COUNT(DISTINCT LOWER(TRIM(country))) AS countries
FROM h WHERE is_current AND host_id IS NOT NULL GROUP BY host_id
"""
