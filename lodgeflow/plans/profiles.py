"""Profiles and checks of the staging tables and the control table.

These run before (or beside) the warehouse loads and tell a data team what
the loads will meet: repeated keys, ambiguous versions, status spellings,
landing delays, orphans, watermarks, heavy keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow import functions as lf
from lodgeflow import schemas
from lodgeflow.functions.text import CANONICAL_STATUSES
from lodgeflow.operators.increments import get_watermark, watermarks
from lodgeflow.plans.changelog import current_bookings
from lodgeflow.sources.staging import Staging

#: Items a frequent-items sketch tracks; counts are then off by less than 0.1% of all rows.
HEAVY_HITTER_ITEMS = 10_000

TABLE_KEYS = (("bookings", "booking_id"), ("hosts", "host_id"), ("listings", "listing_id"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _labels(spark: SparkSession, name: str, values: list) -> DataFrame:
    """A fixed list of report labels (bucket names, table names) with their order."""
    return spark.createDataFrame(
        [(v, i) for i, v in enumerate(values)],
        T.StructType([T.StructField(name, T.StringType()), T.StructField("_order", T.IntegerType())]),
    )


# -- control table -----------------------------------------------------------------
def control_table_scan(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every stored load watermark, unchanged."""
    return Staging(spark, staging_dir).control_table()


def control_watermark_lookup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The watermark of each gold workflow (exact name match), defaulted."""
    return watermarks(Staging(spark, staging_dir).control_table(), schemas.GOLD_WORKFLOWS)


def bookings_since_control_watermark(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings rows created after the fact workflow's stored watermark.

    The watermark is read first (one tiny aggregate), so the filter reaches
    the bookings scan as a literal and can skip row groups.
    """
    staging = Staging(spark, staging_dir)
    mark = get_watermark(staging.control_table(), "fct_bookings")
    return staging.bookings.where(F.col("created_at") > F.lit(mark))


# -- keys and versions --------------------------------------------------------------
def staging_duplicate_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Natural-key values occurring in two or more staging rows, per table."""
    staging = Staging(spark, staging_dir)
    parts = []
    for table, key in TABLE_KEYS:
        counts = (
            staging.table(table)
            .where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), "key_value", "row_count"))
    return _union(parts)


def conflicting_versions_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """(key, created_at) groups holding two or more different rows.

    Two aggregations: exact repeats collapse first (grouping treats NULLs as
    equal), then distinct rows are counted per (key, created_at).
    """
    staging = Staging(spark, staging_dir)
    parts = []
    for table, key in TABLE_KEYS:
        cols = schemas.ENTITIES[table].columns
        rows = staging.table(table).where(F.col(key).isNotNull() & F.col("created_at").isNotNull())
        per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        groups = (
            per_row.groupBy(F.col(key).alias("key_value"), "created_at")
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").cast("bigint").alias("total_rows"))
            .where(F.col("distinct_rows") > 1)
        )
        parts.append(
            groups.select(F.lit(table).alias("table_name"), "key_value", "created_at", "distinct_rows", "total_rows")
        )
    return _union(parts)


def status_spelling_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each stored status spelling with its row count and canonical status."""
    b = Staging(spark, staging_dir).bookings
    counts = b.groupBy("booking_status").agg(F.count(F.lit(1)).alias("row_count"))
    norm = lf.normalise_status("booking_status")
    return counts.select(
        "booking_status",
        "row_count",
        F.coalesce(F.col("booking_status").isin(*CANONICAL_STATUSES), F.lit(False)).alias("exact_match"),
        F.when(norm.isin(*CANONICAL_STATUSES), norm).alias("canonical_status"),
    )


def country_name_variants(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Spellings of listing countries grouped by their normalised form."""
    listings = Staging(spark, staging_dir).listings.where(F.col("country").isNotNull())
    return listings.groupBy(lf.normalise_key("country").alias("country_key")).agg(
        F.countDistinct("country").alias("spellings"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("listing_id").alias("listings"),
    )


# -- freshness ------------------------------------------------------------------------
DELAY_BUCKETS = ["under_1h", "1h_to_6h", "6h_to_1d", "1d_to_7d", "7d_to_30d", "over_30d"]


def landing_delay_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows per creation-to-landing delay bucket and table; every bucket shown."""
    staging = Staging(spark, staging_dir)
    hour = 3600.0
    parts = []
    for table, _ in TABLE_KEYS:
        rows = staging.table(table).where(F.col("created_at").isNotNull())
        seconds = (F.unix_micros("landed_at") - F.unix_micros("created_at")).cast("double") / 1e6
        bucket = (
            F.when(seconds < hour, "under_1h")
            .when(seconds < 6 * hour, "1h_to_6h")
            .when(seconds < 24 * hour, "6h_to_1d")
            .when(seconds < 7 * 24 * hour, "1d_to_7d")
            .when(seconds < 30 * 24 * hour, "7d_to_30d")
            .otherwise("over_30d")
        )
        parts.append(
            rows.select(F.lit(table).alias("table_name"), bucket.alias("bucket"), (seconds / hour).alias("h"))
        )
    stats = _union(parts).groupBy("table_name", "bucket").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("h").alias("max_delay_hours")
    )
    grid = spark.createDataFrame(
        [(t, b) for t, _ in TABLE_KEYS for b in DELAY_BUCKETS], "table_name string, bucket string"
    )
    return grid.join(stats, ["table_name", "bucket"], "left").select(
        "table_name",
        "bucket",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "max_delay_hours",
    )


# -- bookings profiles ------------------------------------------------------------------
def top_listings_by_booking_rows(spark: SparkSession, staging_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` listings named by the most bookings rows, with their share.

    Partial counts per partition, one shuffle by listing, then a per-partition
    top-k merged on the driver (``orderBy`` + ``limit``): only ``top`` rows
    per partition ever leave the executors.
    """
    b = Staging(spark, staging_dir).bookings.select("listing_id")
    counts = b.groupBy("listing_id").agg(F.count(F.lit(1)).alias("row_count"))
    total = b.count()
    best = counts.where(F.col("listing_id").isNotNull()).orderBy(
        F.col("row_count").desc(), F.col("listing_id").asc()
    ).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col("listing_id").asc()))
    return best.select(
        rank.cast("int").alias("listing_rank"),
        "listing_id",
        "row_count",
        (F.col("row_count").cast("double") / F.lit(float(total))).alias("share"),
    )


def approx_heavy_hitter_listings(spark: SparkSession, staging_dir: str, share: float = 0.01) -> DataFrame:
    """Listings named by at least ``share`` of all bookings rows, from one pass.

    A frequent-items sketch of fixed size keeps the candidates, merged over
    all tasks, beside the plain row count. NULL listings never qualify.
    """
    most = math.ceil(1 / share) + 1
    found = Staging(spark, staging_dir).bookings.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(listing_id, {most}, {HEAVY_HITTER_ITEMS}) FILTER (WHERE listing_id IS NOT NULL)").alias("top"),
    )
    return (
        found.select("total", F.explode("top").alias("t"))
        .where(F.col("t.count") >= share * F.col("total"))
        .select(F.col("t.item").alias("listing_id"), F.col("t.count").alias("est_rows"))
    )


def approx_distinct_listings_booked_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per stay month (all rows)."""
    b = Staging(spark, staging_dir).bookings.where(
        F.col("booking_date").isNotNull() & F.col("listing_id").isNotNull()
    )
    return b.groupBy(F.year("booking_date").alias("year"), F.month("booking_date").alias("month")).agg(
        F.approx_count_distinct("listing_id", rsd=0.01).cast("bigint").alias("approx_listings")
    )


def approx_booking_amount_quantiles_by_year(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of current booking amounts per stay year."""
    b = current_bookings(spark, staging_dir).where(
        F.col("booking_amount").isNotNull() & F.col("booking_date").isNotNull()
    )
    q = F.percentile_approx("booking_amount", [0.5, 0.9, 0.99], 10000)
    agg = b.groupBy(F.year("booking_date").alias("year")).agg(q.alias("q"))
    return agg.select(
        "year",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def monthly_active_listings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Distinct listings and bookings per stay month of the current bookings."""
    b = current_bookings(spark, staging_dir).where(
        F.col("booking_date").isNotNull() & F.col("listing_id").isNotNull()
    )
    return b.groupBy(F.year("booking_date").alias("year"), F.month("booking_date").alias("month")).agg(
        F.countDistinct("listing_id").alias("active_listings"), F.count(F.lit(1)).alias("bookings")
    )


LEAD_BUCKETS = ["negative", "0", "1-7", "8-30", "31-90", "91-180", "181+"]


def booking_lead_time_histogram(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current bookings by days from creation (UTC date) to first night."""
    b = current_bookings(spark, staging_dir).where(F.col("booking_date").isNotNull())
    days = F.datediff("booking_date", F.to_date("created_at"))
    bucket = (
        F.when(days < 0, "negative")
        .when(days == 0, "0")
        .when(days <= 7, "1-7")
        .when(days <= 30, "8-30")
        .when(days <= 90, "31-90")
        .when(days <= 180, "91-180")
        .otherwise("181+")
    )
    counts = b.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("bookings"))
    return (
        _labels(spark, "bucket", LEAD_BUCKETS)
        .join(counts, "bucket", "left")
        .select("bucket", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"))
    )


def status_funnel(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings per (first status, latest status), statuses normalised.

    One aggregation per booking: ``min_by``/``max_by`` over a struct of the
    ordering columns pick the earliest and the newest row (struct order puts
    NULL fields first, which is "NULLs first" ascending and "NULLs last"
    descending), with partial aggregation before the shuffle.
    """
    b = Staging(spark, staging_dir).bookings.where(
        F.col("booking_id").isNotNull() & F.col("created_at").isNotNull()
    )
    others = [c for c in schemas.BOOKING.columns if c not in ("booking_id", "created_at")]
    order = F.struct("created_at", "landed_at", *others)
    per_booking = b.groupBy("booking_id").agg(
        F.min_by("booking_status", order).alias("first"),
        F.max_by("booking_status", order).alias("latest"),
    )
    return per_booking.groupBy(
        lf.normalise_status("first").alias("first_status"),
        lf.normalise_status("latest").alias("latest_status"),
    ).agg(F.count(F.lit(1)).alias("bookings"))


CANCEL_BUCKETS = ["0", "1-2", "3-7", "8-30", "31+"]


def cancellation_timing(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Cancelled bookings by whole days from first row to first cancelled row."""
    b = Staging(spark, staging_dir).bookings.where(
        F.col("booking_id").isNotNull() & F.col("created_at").isNotNull()
    )
    cancelled = lf.normalise_status("booking_status") == "CANCELLED"
    per_booking = b.groupBy("booking_id").agg(
        F.min("created_at").alias("first_at"),
        F.min(F.when(cancelled, F.col("created_at"))).alias("cancel_at"),
    ).where(F.col("cancel_at").isNotNull())
    micros = F.unix_micros("cancel_at") - F.unix_micros("first_at")
    days = F.floor(micros / F.lit(86_400_000_000))
    bucket = (
        F.when(days <= 0, "0")
        .when(days <= 2, "1-2")
        .when(days <= 7, "3-7")
        .when(days <= 30, "8-30")
        .otherwise("31+")
    )
    counts = per_booking.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("bookings"))
    return (
        _labels(spark, "bucket", CANCEL_BUCKETS)
        .join(counts, "bucket", "left")
        .select("bucket", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"))
    )


def orphan_bookings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current bookings naming a listing that no listings row has, per listing."""
    staging = Staging(spark, staging_dir)
    b = current_bookings(spark, staging_dir).where(F.col("listing_id").isNotNull())
    known = staging.listings.where(F.col("listing_id").isNotNull()).select("listing_id").distinct()
    return (
        b.join(known, "listing_id", "left_anti")
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.min("booking_date").alias("first_booking_date"))
    )


# -- the same queries in plain SQL (DuckDB, staging tables as views) --------------------
# Each constant states in plain SQL what the query of the same name returns;
# the tests compare both on small data.
_CURRENT_BOOKINGS_SQL = """
current_bookings AS (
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
    WHERE landed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND booking_id IS NOT NULL AND created_at IS NOT NULL) AS ranked
  WHERE rn = 1)
"""

CONTROL_TABLE_SCAN_SQL = "SELECT wf_name, last_processed_at FROM control_table"

CONTROL_WATERMARK_LOOKUP_SQL = """
SELECT w.wf_name,
       COALESCE(MAX(c.last_processed_at), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS watermark
FROM (VALUES ('dim_host'), ('dim_listing'), ('fct_bookings')) AS w(wf_name)
LEFT JOIN control_table AS c ON c.wf_name = w.wf_name
GROUP BY w.wf_name
"""

BOOKINGS_SINCE_CONTROL_WATERMARK_SQL = """
SELECT * FROM bookings
WHERE created_at > (
  SELECT COALESCE(MAX(last_processed_at), TIMESTAMPTZ '2000-01-01 00:00:00+00')
  FROM control_table WHERE wf_name = 'fct_bookings')
"""

STAGING_DUPLICATE_KEYS_SQL = """
SELECT 'bookings' AS table_name, booking_id AS key_value, COUNT(*) AS row_count
FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'hosts', host_id, COUNT(*) FROM hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'listings', listing_id, COUNT(*) FROM listings WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING COUNT(*) > 1
"""

CONFLICTING_VERSIONS_REPORT_SQL = """
WITH b AS (
  SELECT booking_id AS k, created_at, COUNT(*) AS n FROM bookings
  WHERE booking_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee,
           service_fee, booking_status, created_at),
h AS (
  SELECT host_id AS k, created_at, COUNT(*) AS n FROM hosts
  WHERE host_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY host_id, host_name, host_since, is_superhost, response_rate, created_at),
l AS (
  SELECT listing_id AS k, created_at, COUNT(*) AS n FROM listings
  WHERE listing_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms,
           bathrooms, price_per_night, created_at)
SELECT 'bookings' AS table_name, k AS key_value, created_at, COUNT(*) AS distinct_rows,
       SUM(n) AS total_rows FROM b GROUP BY k, created_at HAVING COUNT(*) > 1
UNION ALL
SELECT 'hosts', k, created_at, COUNT(*), SUM(n) FROM h GROUP BY k, created_at HAVING COUNT(*) > 1
UNION ALL
SELECT 'listings', k, created_at, COUNT(*), SUM(n) FROM l GROUP BY k, created_at HAVING COUNT(*) > 1
"""

STATUS_SPELLING_REPORT_SQL = """
SELECT booking_status, COUNT(*) AS row_count,
       COALESCE(booking_status IN ('PENDING', 'CONFIRMED', 'CHECKED_IN', 'CHECKED_OUT', 'COMPLETED',
                                   'CANCELLED', 'NO_SHOW', 'REFUNDED'), FALSE) AS exact_match,
       CASE WHEN UPPER(TRIM(booking_status)) IN ('PENDING', 'CONFIRMED', 'CHECKED_IN', 'CHECKED_OUT',
                                                'COMPLETED', 'CANCELLED', 'NO_SHOW', 'REFUNDED')
            THEN UPPER(TRIM(booking_status)) END AS canonical_status
FROM bookings GROUP BY booking_status
"""

COUNTRY_NAME_VARIANTS_SQL = """
SELECT LOWER(TRIM(country)) AS country_key, COUNT(DISTINCT country) AS spellings,
       COUNT(*) AS row_count, COUNT(DISTINCT listing_id) AS listings
FROM listings WHERE country IS NOT NULL GROUP BY LOWER(TRIM(country))
"""

TOP_LISTINGS_BY_BOOKING_ROWS_SQL = """
WITH c AS (SELECT listing_id, COUNT(*) AS row_count FROM bookings
           WHERE listing_id IS NOT NULL GROUP BY listing_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, listing_id ASC) AS INTEGER)
             AS listing_rank, listing_id, row_count FROM c)
SELECT listing_rank, listing_id, row_count,
       row_count::DOUBLE / (SELECT COUNT(*) FROM bookings) AS share
FROM r WHERE listing_rank <= 20
"""

MONTHLY_ACTIVE_LISTINGS_SQL = f"""
WITH {_CURRENT_BOOKINGS_SQL}
SELECT CAST(YEAR(booking_date) AS INTEGER) AS year, CAST(MONTH(booking_date) AS INTEGER) AS month,
       COUNT(DISTINCT listing_id) AS active_listings, COUNT(*) AS bookings
FROM current_bookings WHERE booking_date IS NOT NULL AND listing_id IS NOT NULL
GROUP BY 1, 2
"""

BOOKING_LEAD_TIME_HISTOGRAM_SQL = f"""
WITH {_CURRENT_BOOKINGS_SQL},
lead AS (
  SELECT booking_date - CAST(timezone('UTC', created_at) AS DATE) AS d
  FROM current_bookings WHERE booking_date IS NOT NULL),
b AS (
  SELECT CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN '0' WHEN d <= 7 THEN '1-7'
              WHEN d <= 30 THEN '8-30' WHEN d <= 90 THEN '31-90' WHEN d <= 180 THEN '91-180'
              ELSE '181+' END AS bucket FROM lead)
SELECT k.bucket, COUNT(b.bucket) AS bookings
FROM (VALUES ('negative'), ('0'), ('1-7'), ('8-30'), ('31-90'), ('91-180'), ('181+')) AS k(bucket)
LEFT JOIN b ON b.bucket = k.bucket GROUP BY k.bucket
"""

STATUS_FUNNEL_SQL = f"""
WITH {_CURRENT_BOOKINGS_SQL},
firsts AS (
  SELECT booking_id, booking_status FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY booking_id
      ORDER BY created_at ASC NULLS FIRST, landed_at ASC NULLS FIRST, listing_id ASC NULLS FIRST,
               booking_date ASC NULLS FIRST, nights_booked ASC NULLS FIRST,
               booking_amount ASC NULLS FIRST, cleaning_fee ASC NULLS FIRST,
               service_fee ASC NULLS FIRST, booking_status ASC NULLS FIRST) AS rn
    FROM bookings WHERE booking_id IS NOT NULL AND created_at IS NOT NULL) AS r
  WHERE rn = 1)
SELECT UPPER(TRIM(f.booking_status)) AS first_status, UPPER(TRIM(c.booking_status)) AS latest_status,
       COUNT(*) AS bookings
FROM firsts AS f JOIN current_bookings AS c USING (booking_id)
GROUP BY 1, 2
"""

CANCELLATION_TIMING_SQL = """
WITH per AS (
  SELECT booking_id, MIN(created_at) AS first_at,
         MIN(CASE WHEN UPPER(TRIM(booking_status)) = 'CANCELLED' THEN created_at END) AS cancel_at
  FROM bookings WHERE booking_id IS NOT NULL AND created_at IS NOT NULL GROUP BY booking_id),
d AS (
  SELECT FLOOR((epoch_us(cancel_at) - epoch_us(first_at)) / 86400000000.0) AS days
  FROM per WHERE cancel_at IS NOT NULL),
b AS (
  SELECT CASE WHEN days <= 0 THEN '0' WHEN days <= 2 THEN '1-2' WHEN days <= 7 THEN '3-7'
              WHEN days <= 30 THEN '8-30' ELSE '31+' END AS bucket FROM d)
SELECT k.bucket, COUNT(b.bucket) AS bookings
FROM (VALUES ('0'), ('1-2'), ('3-7'), ('8-30'), ('31+')) AS k(bucket)
LEFT JOIN b ON b.bucket = k.bucket GROUP BY k.bucket
"""

ORPHAN_BOOKINGS_SQL = f"""
WITH {_CURRENT_BOOKINGS_SQL}
SELECT listing_id, COUNT(*) AS bookings, MIN(booking_date) AS first_booking_date
FROM current_bookings AS c
WHERE listing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings AS l WHERE l.listing_id = c.listing_id)
GROUP BY listing_id
"""

LANDING_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT 'bookings' AS table_name, (epoch_us(landed_at) - epoch_us(created_at)) / 1e6 AS s
  FROM bookings WHERE created_at IS NOT NULL
  UNION ALL SELECT 'hosts', (epoch_us(landed_at) - epoch_us(created_at)) / 1e6
  FROM hosts WHERE created_at IS NOT NULL
  UNION ALL SELECT 'listings', (epoch_us(landed_at) - epoch_us(created_at)) / 1e6
  FROM listings WHERE created_at IS NOT NULL),
b AS (
  SELECT table_name, s / 3600.0 AS h,
         CASE WHEN s < 3600 THEN 'under_1h' WHEN s < 21600 THEN '1h_to_6h'
              WHEN s < 86400 THEN '6h_to_1d' WHEN s < 604800 THEN '1d_to_7d'
              WHEN s < 2592000 THEN '7d_to_30d' ELSE 'over_30d' END AS bucket FROM d),
g AS (
  SELECT t.table_name, k.bucket
  FROM (VALUES ('bookings'), ('hosts'), ('listings')) AS t(table_name),
       (VALUES ('under_1h'), ('1h_to_6h'), ('6h_to_1d'), ('1d_to_7d'), ('7d_to_30d'),
               ('over_30d')) AS k(bucket))
SELECT g.table_name, g.bucket, COUNT(b.h) AS row_count, MAX(b.h) AS max_delay_hours
FROM g LEFT JOIN b ON b.table_name = g.table_name AND b.bucket = g.bucket
GROUP BY g.table_name, g.bucket
"""
