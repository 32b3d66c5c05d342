"""The warehouse layers as DataFrame transformations (no I/O here).

staging --append--> bronze --dedup + upsert--> silver --type 2--> snapshots
snapshots --watermark + upsert--> dim_host, dim_listing
silver bookings --point-in-time keys + upsert--> fct_bookings
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import functions as lf
from lodgeflow import schemas
from lodgeflow.operators.dedup import dedup_latest
from lodgeflow.operators.increments import filter_high_water_mark
from lodgeflow.operators.joins import current_version_join, lookup_with_default, point_in_time_join
from lodgeflow.operators.merge import merge_upsert
from lodgeflow.operators.scd2 import scd2_check, scd2_dimension
from lodgeflow.session import few_rows
from lodgeflow.sources.calendar import date_spine

BRONZE_METADATA = ("_bronze_loaded_at", "_bronze_load_date", "year", "month", "day")
SILVER_METADATA = ("_bronze_loaded_at", "year", "month", "day", "_rn", "_silver_loaded_at")

# Calendar range of dim_date: 2020-01-01 up to, not including, 2030-12-31.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# -- bronze ------------------------------------------------------------------
def add_ingest_metadata(df: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Stamp rows with the load clock: time, date and its year, month, day."""
    load_date = F.to_date(ts(run_at))
    return df.select(
        *df.columns,
        ts(run_at).alias("_bronze_loaded_at"),
        load_date.alias("_bronze_load_date"),
        F.year(load_date).alias("year"),
        F.month(load_date).alias("month"),
        F.dayofmonth(load_date).alias("day"),
    )


def bronze_rows(visible: DataFrame, entity: schemas.Entity, mark, run_at: dt.datetime) -> DataFrame:
    """Rows a bronze load appends: visible staging rows newer than ``mark``.

    ``mark`` is the largest ``created_at`` already in bronze, or ``None`` on
    the first load (no filter). The comparison is strict, so ties with the
    mark, late rows and NULL ``created_at`` are not appended.
    """
    rows = visible.select(*entity.columns)
    if mark is not None:
        rows = filter_high_water_mark(rows, "created_at", mark)
    return add_ingest_metadata(rows, run_at)


def without_names(hosts: DataFrame, erased: DataFrame) -> DataFrame:
    """``hosts`` with ``host_name`` NULL for each ``host_id`` in ``erased``, which holds an id once."""
    marked = hosts.join(erased.select("host_id", F.lit(True).alias("_erased")), "host_id", "left")
    name = F.when(F.col("_erased").isNull(), F.col("host_name")).alias("host_name")
    return marked.select(*[name if c == "host_name" else c for c in hosts.columns])


# -- silver ------------------------------------------------------------------
def silver_increment(bronze: DataFrame, mark) -> DataFrame:
    """Bronze rows loaded after ``mark`` (the largest ``_silver_loaded_at``).

    The implied ``_bronze_load_date >= date(mark)`` lets the scan prune
    bronze's load-date partitions; ``None`` (empty silver) takes everything.
    """
    if mark is None:
        return bronze
    return bronze.where(
        (F.col("_bronze_load_date") >= F.to_date(F.lit(mark).cast("timestamp")))
        & (F.col("_bronze_loaded_at") > F.lit(mark).cast("timestamp"))
    )


def missing_rows(visible: DataFrame, bronze: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Visible staging rows that bronze lacks, repeats counted: of three equal rows and one stored, two are missing."""
    return visible.select(*entity.columns).exceptAll(bronze.select(*entity.columns))


def newest_versions(bronze: DataFrame, increment: DataFrame, entity: schemas.Entity) -> DataFrame:
    """The newest bronze row, by ``created_at``, of each key in ``increment``, with ``_rn`` = 1. NULL keys are left out."""
    keys = increment.select(entity.key).distinct()
    order = ["created_at", *[c for c in entity.columns if c not in (entity.key, "created_at")], "_bronze_loaded_at"]
    return dedup_latest(bronze.join(keys, entity.key, "left_semi"), [entity.key], order, rank_column="_rn")


def silver_repairs(bronze: DataFrame, silver: DataFrame, entity: schemas.Entity, run_at: dt.datetime) -> DataFrame:
    """The newest bronze row of each key that the load at ``run_at`` touched, where silver lacks or contradicts it.

    Newest is by ``created_at``, not by load time, so an older row that was
    appended late never replaces a newer one. NULL keys are left out.
    """
    newest = newest_versions(bronze, bronze.where(F.col("_bronze_loaded_at") == ts(run_at)), entity)
    same = F.lit(True)
    for c in entity.silver_updates:
        same = same & newest[c].eqNullSafe(silver[c])
    return newest.join(silver, (newest[entity.key] == silver[entity.key]) & same, "left_anti")


def silver_dedup(increment: DataFrame, entity: schemas.Entity, dedup_keys: list[str] | None = None) -> DataFrame:
    """Newest row per key of an increment, with ``_rn`` = 1.

    Newest = greatest ``_bronze_loaded_at``, then ``created_at``, then the other
    source columns in table order, all descending with NULLs last; this makes
    the winner deterministic although one load stamps all its rows alike.
    """
    keys = dedup_keys or [entity.key]
    others = [c for c in entity.columns if c not in keys and c != "created_at"]
    order = ["_bronze_loaded_at", "created_at", *others]
    return dedup_latest(increment, keys, order, rank_column="_rn")


def silver_rows(dedup: DataFrame, entity: schemas.Entity, run_at: dt.datetime) -> DataFrame:
    return dedup.select(
        *entity.columns,
        "_bronze_loaded_at",
        "year",
        "month",
        "day",
        F.col("_rn").cast("int").alias("_rn"),
        ts(run_at).alias("_silver_loaded_at"),
    )


def silver_updates(entity: schemas.Entity) -> list[str]:
    """Columns that a newer row overwrites in silver; the others keep their first value."""
    return [*entity.silver_updates, "_silver_loaded_at"]


# -- snapshots ---------------------------------------------------------------
def snapshot_source(silver: DataFrame, entity: schemas.Entity) -> DataFrame:
    return silver.select(*entity.columns, "_silver_loaded_at")


def snapshot(history: DataFrame | None, silver: DataFrame, entity: schemas.Entity, run_at: dt.datetime) -> DataFrame:
    """Next type-2 history of silver, hard deletes closing versions."""
    return scd2_check(
        history, snapshot_source(silver, entity), entity.key, entity.checked, run_at, True
    )


# -- gold --------------------------------------------------------------------
def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Calendar dimension, one row per day in ``[start, end)``."""
    d = F.col("date_day")
    parts = lf.date_parts(d)
    return date_spine(spark, start, end).select(
        lf.date_key(d).alias("date_key"),
        d.alias("full_date"),
        lf.day_of_week(d).alias("day_of_week"),
        lf.day_name(d).alias("day_name"),
        parts["day"].alias("day_of_month"),
        parts["month"].alias("month_number"),
        lf.month_name(d).alias("month_name"),
        parts["quarter"].alias("quarter"),
        parts["year"].alias("year"),
        lf.week_of_year(d).alias("week_of_year"),
        lf.is_weekend(d).alias("is_weekend"),
        lf.fiscal_year(d).alias("fiscal_year"),
    )


DIM_KEYS = {"hosts": "host_key", "listings": "listing_key"}
#: Columns that hold MD5 hashes as text; loads shuffle them as bytes.
HASHED_KEYS = (*DIM_KEYS.values(), "dbt_scd_id")


def dimension_rows(history: DataFrame, entity: schemas.Entity, watermark, as_written: bool = False) -> DataFrame:
    """History rows a dimension load takes, published with key and flags.

    Rows are taken when the later of ``dbt_updated_at`` and ``dbt_valid_to``
    is past the watermark, so closing a version reaches the dimension too.
    ``as_written`` looks at ``dbt_updated_at`` only: closures are then never
    published and old versions stay current. ``watermark`` None: all rows.
    """
    if watermark is not None:
        changed = F.col("dbt_updated_at") if as_written else F.greatest("dbt_updated_at", "dbt_valid_to")
        history = history.where(changed > F.lit(watermark).cast("timestamp"))
    return scd2_dimension(history, entity.key, DIM_KEYS[entity.name], entity.attributes)


#: What a load overwrites in a stored version; its attributes never change once it is opened.
DIMENSION_UPDATES = ("effective_to", "is_current")


def set_watermarks(control: DataFrame | None, spark: SparkSession, workflows: Sequence[str], run_at: dt.datetime) -> DataFrame:
    """Upsert ``(wf_name, run_at)`` for each workflow into the control state."""
    rows = few_rows(spark, [(name, run_at) for name in workflows], schemas.CONTROL)
    return merge_upsert(control, rows, ["wf_name"], ["last_processed_at"])


#: What a load overwrites in a stored fact row; the date key keeps its first value.
FACT_UPDATES = (
    "listing_key",
    "host_key",
    "booking_status_key",
    "nights_booked",
    "booking_amount",
    "cleaning_fee",
    "service_fee",
    "total_revenue",
    "avg_amount_per_night",
    "_gold_loaded_at",
)


def fact_keys(bookings: DataFrame, dim_listing: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Silver bookings with ``listing_key`` and ``host_key`` as of the booking date.

    * listing_key: the listing version valid at the booking date (midnight).
    * host_key: the version valid at that date of the host named by the
      listing's *current* version.
    """
    at = F.col("booking_date").cast("timestamp")
    keyed = point_in_time_join(
        bookings, dim_listing, "listing_id", "listing_id", at, "effective_from", "effective_to",
        {"listing_key": "listing_key"},
    )
    keyed = current_version_join(keyed, dim_listing, "listing_id", "listing_id", {"host_id": "_owner_id"})
    return point_in_time_join(
        keyed, dim_host, "_owner_id", "host_id", at, "effective_from", "effective_to",
        {"host_key": "host_key"},
    )


def fact_rows(
    bookings: DataFrame,
    dim_listing: DataFrame,
    dim_host: DataFrame,
    status: DataFrame,
    run_at: dt.datetime,
) -> DataFrame:
    """Fact rows of silver bookings: keys as of the booking date, status and measures.

    ``booking_status_key`` is an exact match in the status seed, else -1.
    """
    keyed = fact_keys(bookings, dim_listing, dim_host)
    keyed = lookup_with_default(keyed, status, "booking_status", "booking_status_key", -1)
    return keyed.select(
        "booking_id",
        lf.date_key("booking_date").alias("booking_date_key"),
        "listing_key",
        "host_key",
        F.col("booking_status_key").cast("int").alias("booking_status_key"),
        "nights_booked",
        "booking_amount",
        "cleaning_fee",
        "service_fee",
        lf.total_revenue("booking_amount", "cleaning_fee", "service_fee").alias("total_revenue"),
        lf.per_night("booking_amount", "nights_booked").alias("avg_amount_per_night"),
        ts(run_at).alias("_gold_loaded_at"),
    )
