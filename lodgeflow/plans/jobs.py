"""The warehouse's tables and load audits, as jobs of ``(spark, staging_dir)``.

Each job returns a table (or an audit of the loads) of the quarterly
warehouse built by :mod:`lodgeflow.plans.warehouse`: nine runs at the first
day of each quarter, 2023-04-01 to 2025-04-01, unless it names a variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.checks import interval_report, row_counts
from lodgeflow.operators.dedup import dedup_latest
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.refresh import ENTITIES, bronze_table, silver_table
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.store import LOG_SCHEMA

EMPTY_MARK = "1900-01-01 00:00:00"

WAREHOUSE_TABLES = (
    "bronze_bookings",
    "bronze_hosts",
    "bronze_listings",
    "silver_bookings",
    "silver_hosts",
    "silver_listings",
    "snp_hosts",
    "snp_listings",
    "dim_host",
    "dim_listing",
    "dim_date",
    "dim_booking_status",
    "fct_bookings",
    "control_table",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- layer tables ------------------------------------------------------------------
def bronze_bookings_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bronze bookings after the nine quarterly appends."""
    return wh.table(spark, staging_dir, "bronze_bookings")


def bronze_hosts_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bronze hosts after the nine quarterly appends."""
    return wh.table(spark, staging_dir, "bronze_hosts")


def bronze_listings_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bronze listings after the nine quarterly appends."""
    return wh.table(spark, staging_dir, "bronze_listings")


def silver_bookings_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver bookings (one row per booking_id) after nine upserts."""
    return wh.table(spark, staging_dir, "silver_bookings")


def silver_hosts_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver hosts (one row per host_id) after nine upserts."""
    return wh.table(spark, staging_dir, "silver_hosts")


def silver_listings_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver listings (one row per listing_id) after nine upserts."""
    return wh.table(spark, staging_dir, "silver_listings")


def snapshot_hosts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type-2 history of silver hosts after nine snapshots."""
    return wh.table(spark, staging_dir, "snp_hosts")


def snapshot_listings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type-2 history of silver listings after nine snapshots."""
    return wh.table(spark, staging_dir, "snp_listings")


def dim_host_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The host dimension after nine watermark loads."""
    return wh.table(spark, staging_dir, "dim_host")


def dim_listing_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The listing dimension after nine watermark loads (stored by country)."""
    return wh.table(spark, staging_dir, "dim_listing")


def dim_host_as_written(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The host dimension when loads select history by ``dbt_updated_at`` alone.

    Closing a version changes only its end, so closures never arrive and
    every version stays current: the defect the default load avoids.
    """
    return wh.table(spark, staging_dir, "dim_host", variant="as_written")


def fct_bookings_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The bookings fact after nine incremental loads."""
    return wh.table(spark, staging_dir, "fct_bookings")


def warehouse_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Row counts of every table the quarterly refresh writes."""
    return wh.table_sizes(wh.warehouse(spark, staging_dir), WAREHOUSE_TABLES)


def bronze_silver_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Row counts after nine runs of the bronze and silver layers alone."""
    names = tuple(f"{layer}_{e.name}" for layer in ("bronze", "silver") for e in ENTITIES)
    return wh.table_sizes(wh.warehouse(spark, staging_dir, "bronze_silver"), names)


def refresh_rerun_without_new_input(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Control state after one more run with no new staging rows."""
    return wh.table(spark, staging_dir, "control_table", variant="rerun")


def refresh_restart_after_failure(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The fact's clock-independent columns after a run was stopped and resumed."""
    fact = wh.table(spark, staging_dir, "fct_bookings", variant="restart")
    return fact.where(F.col("booking_id").isNotNull()).select(
        "booking_id",
        "booking_date_key",
        "booking_status_key",
        "nights_booked",
        "booking_amount",
        "cleaning_fee",
        "service_fee",
        "total_revenue",
        "avg_amount_per_night",
    )


def bookings_full_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver bookings after one first load of every staging row."""
    return wh.table(spark, staging_dir, "silver_bookings", variant="full_load")


def listings_dedup_by_host_as_written(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The listing per owner that deduplicating by ``host_id`` keeps.

    The whole listings table is one increment with one load time; the
    newest row per ``host_id`` survives, so an owner of many listings keeps
    one. This is why the silver load deduplicates by ``listing_id``.
    """
    entity = schemas.LISTING
    rows = Staging(spark, staging_dir).listings.select(*entity.columns)
    others = [c for c in entity.columns if c not in ("host_id", "created_at")]
    return dedup_latest(rows, ["host_id"], ["created_at", *others])


# -- checks ------------------------------------------------------------------------
def bronze_source_count_check(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staging tables whose row count differs from bronze after the last load."""
    store = wh.warehouse(spark, staging_dir)
    staging = Staging(spark, staging_dir)
    parts = []
    for e in ENTITIES:
        counts = row_counts(staging.table(e.name), store.read(bronze_table(e)))
        parts.append(
            counts.select(
                F.lit(e.name).alias("table_name"),
                "source_count",
                F.col("target_count").alias("bronze_count"),
                (F.col("source_count") - F.col("target_count")).alias("difference"),
            )
        )
    return _union(parts).where(F.col("difference") != 0)


def silver_key_checks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Failing not-null and unique checks of the silver keys after the last load."""
    store = wh.warehouse(spark, staging_dir)
    parts = []
    for e in ENTITIES:
        silver = store.read(silver_table(e))
        k = F.col(e.key)
        per_key = silver.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        stats = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
            F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("unique"),
        )
        for check in ("not_null", "unique"):
            parts.append(
                stats.select(
                    F.lit(silver_table(e)).alias("table_name"),
                    F.lit(check).alias("check_name"),
                    F.col(check).cast("bigint").alias("failures"),
                )
            )
    return _union(parts).where(F.col("failures") > 0)


def scd2_history_invariants(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Open-version and overlap checks of the four versioned tables."""
    store = wh.warehouse(spark, staging_dir)
    specs = (
        ("snp_hosts", "host_id", "dbt_valid_from", "dbt_valid_to"),
        ("snp_listings", "listing_id", "dbt_valid_from", "dbt_valid_to"),
        ("dim_host", "host_id", "effective_from", "effective_to"),
        ("dim_listing", "listing_id", "effective_from", "effective_to"),
    )
    parts = [
        interval_report(store.read(t), k, s, e).select(F.lit(t).alias("table_name"), "*")
        for t, k, s, e in specs
    ]
    return _union(parts)


def listing_country_moves(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Listings whose dimension versions carry two or more country values."""
    dim = wh.table(spark, staging_dir, "dim_listing")
    per_listing = dim.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        (
            F.countDistinct("country") + F.max(F.col("country").isNull().cast("int"))
        ).alias("countries"),
        F.max(F.when(F.col("is_current"), F.col("country"))).alias("current_country"),
    )
    return per_listing.where(F.col("countries") >= 2).select(
        "listing_id",
        F.col("versions").cast("bigint"),
        F.col("countries").cast("bigint"),
        "current_country",
    )


MEASURES = ("nights_booked", "booking_amount", "cleaning_fee", "service_fee")


def fact_matches_silver(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings where the fact and silver disagree, with the first issue found."""
    store = wh.warehouse(spark, staging_dir)
    silver = store.read("silver_bookings").where(F.col("booking_id").isNotNull())
    fact = store.read("fct_bookings").where(F.col("booking_id").isNotNull())
    per_fact = fact.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(m).alias(f"f_{m}") for m in MEASURES]
    )
    s = silver.select("booking_id", *[F.col(m).alias(f"s_{m}") for m in MEASURES], F.lit(True).alias("_in_s"))
    joined = s.join(per_fact, "booking_id", "full_outer")
    mismatch = F.lit(False)
    for m in MEASURES:
        mismatch = mismatch | ~F.col(f"s_{m}").eqNullSafe(F.col(f"f_{m}"))
    issue = (
        F.when(F.col("_n").isNull(), "missing_in_fact")
        .when(F.col("_in_s").isNull(), "missing_in_silver")
        .when(F.col("_n") >= 2, "duplicated")
        .when(mismatch, "measure_mismatch")
    )
    return joined.select("booking_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def unresolved_fact_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Fact rows lacking a listing, host or status key or a measure."""
    fact = wh.table(spark, staging_dir, "fct_bookings")
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("listing_key").isNull()).alias("null_listing_key"),
        F.count_if(F.col("host_key").isNull()).alias("null_host_key"),
        F.count_if(F.col("booking_status_key") == -1).alias("unknown_status"),
        F.count_if(F.col("total_revenue").isNull()).alias("null_total_revenue"),
        F.count_if(F.col("avg_amount_per_night").isNull()).alias("null_avg_amount_per_night"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(24,2)").alias("sum_total_revenue"),
    )


# -- load audits (from the load log) ---------------------------------------------------
def _log(spark: SparkSession, staging_dir: str) -> DataFrame:
    store = wh.warehouse(spark, staging_dir)
    return spark.read.schema(LOG_SCHEMA).parquet(store.log_path)


def _metric(name: str, kind: str = "bigint"):
    return F.get_json_object("metrics_json", f"$.{name}").cast(kind)


def _visible_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """``(entity, run_at, visible_rows)``: staging rows that had landed by each logged run.

    One pass over each table's landing times counts them for all runs.
    """
    runs = wh.warehouse(spark, staging_dir).runs()
    staging = Staging(spark, staging_dir)
    seen = []
    for name in (e.name for e in ENTITIES):
        counts = staging.table(name).agg(*(F.count_if(F.col("landed_at") <= F.lit(r)) for r in runs)).first()
        seen += [(name, r, n) for r, n in zip(runs, counts)]
    return spark.createDataFrame(seen, "entity string, run_at timestamp, visible_rows long")


def _bronze_log(spark: SparkSession, staging_dir: str) -> DataFrame:
    log = _log(spark, staging_dir).where((F.col("step") == "bronze") & F.col("table_name").isNotNull())
    return log.withColumn("entity", F.regexp_replace("table_name", "^bronze_", ""))


def staging_high_water_marks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per bronze run and table: the mark filtered on, rows visible and appended."""
    log = _bronze_log(spark, staging_dir).join(_visible_rows(spark, staging_dir), ["entity", "run_at"])
    mark = F.coalesce(
        F.to_timestamp(F.get_json_object("metrics_json", "$.high_water_mark")),
        F.lit(EMPTY_MARK).cast("timestamp"),
    )
    return log.select(
        F.col("entity").alias("table_name"),
        F.col("run_at"),
        mark.alias("high_water_mark"),
        "visible_rows",
        _metric("appended_rows").alias("appended_rows"),
    )


def distinct_keys_by_run(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimated distinct keys of each bronze load and of the whole table after it.

    Every load stores a sketch of its keys in the load log. Sketches merge
    without counting a key twice, so the totals need no second look at bronze.
    """
    so_far = Window.partitionBy("entity").orderBy("run_at")
    sketched = _bronze_log(spark, staging_dir).withColumn(
        "sketch", F.unbase64(F.get_json_object("metrics_json", "$.key_sketch"))
    )
    return sketched.select(
        F.col("entity").alias("table_name"),
        "run_at",
        _metric("appended_rows").alias("appended_rows"),
        F.hll_sketch_estimate("sketch").alias("run_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("total_keys"),
    )


LOG_STEPS_OF_LAYER = {
    "bronze": ("bronze",),
    "silver": ("silver",),
    "snapshots": ("snapshot",),
    "gold": ("calendar", "dim_host", "dim_listing", "fct_bookings"),
}


def warehouse_run_timings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Seconds that each layer took in each run, beside the staging rows the run could see."""
    loads = _log(spark, staging_dir).where("table_name IS NOT NULL")
    layer = F.create_map(*(F.lit(x) for name, steps in LOG_STEPS_OF_LAYER.items() for step in steps for x in (step, name)))
    started, ended = (F.unix_micros(F.to_timestamp(_metric(name, "string"))) for name in ("started_at", "ended_at"))
    took = (
        loads.withColumn("layer", layer[F.col("step")])
        .where("layer IS NOT NULL")
        .groupBy("run_at", "layer")
        .agg(((F.max(ended) - F.min(started)) / 1e6).alias("seconds"))
    )
    staged = _visible_rows(spark, staging_dir).groupBy("run_at").agg(F.sum("visible_rows").alias("staging_rows"))
    return took.join(staged, "run_at")


def partition_changes_by_run(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows that each run inserted and updated, per stored partition of the upserted tables.

    A copy of the warehouse needs to fetch only the partitions listed for a
    run; all others kept their files.
    """
    change = "array<struct<partition: string, inserted_rows: long, updated_rows: long>>"
    log = _log(spark, staging_dir).where(F.col("table_name").isin(*(silver_table(e) for e in ENTITIES), "dim_listing", "fct_bookings"))
    changes = log.select("table_name", "run_at", F.explode(F.from_json(_metric("partitions", "string"), change)).alias("change"))
    part = lambda column: F.get_json_object("change.partition", f"$.{column}")
    value = (
        F.when(F.col("table_name") == "dim_listing", part("country"))
        .when(F.col("table_name") == "fct_bookings", part("booking_date_key"))
        .otherwise(F.make_date(*(part(c).cast("int") for c in ("year", "month", "day"))).cast("string"))
    )
    return changes.select("table_name", "run_at", value.alias("partition_value"), "change.inserted_rows", "change.updated_rows")


def load_audit_by_run(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per silver run and table: increment, deduplicated, inserted, updated rows."""
    log = _log(spark, staging_dir).where((F.col("step") == "silver") & F.col("table_name").isNotNull())
    return log.select(
        "table_name",
        "run_at",
        _metric("increment_rows").alias("increment_rows"),
        _metric("deduplicated_rows").alias("deduplicated_rows"),
        _metric("inserted_rows").alias("inserted_rows"),
        _metric("updated_rows").alias("updated_rows"),
    )


def late_rows_dropped_by_bronze(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staging rows the bronze loads never append, by table and reason.

    A row is first visible at the earliest run at or after its landing. The
    first run appends everything; a later run appends only rows above its
    mark, and marks never fall, so a row not above the mark at its first
    visible run is never appended: NULL ``created_at``, equal to the mark,
    or below it (late).
    """
    staging = Staging(spark, staging_dir)
    marks = _bronze_log(spark, staging_dir).select(
        F.col("entity").alias("table_name"),
        F.col("run_at").alias("first_run"),
        F.to_timestamp(F.get_json_object("metrics_json", "$.high_water_mark")).alias("mark"),
    )
    runs = list(wh.QUARTERLY_RUNS)
    first_run = None
    for r in runs:
        ts = F.lit(r).cast("timestamp")
        first_run = F.when(F.col("landed_at") <= ts, ts) if first_run is None else first_run.when(
            F.col("landed_at") <= ts, ts
        )
    parts = []
    for e in ENTITIES:
        rows = staging.table(e.name).select(
            F.lit(e.name).alias("table_name"), "created_at", first_run.alias("first_run")
        )
        parts.append(rows)
    rows = _union(parts).where(F.col("first_run") > F.lit(runs[0]).cast("timestamp"))
    joined = rows.join(F.broadcast(marks), ["table_name", "first_run"], "left")
    reason = (
        F.when(F.col("created_at").isNull(), "null_created_at")
        .when(F.col("created_at") == F.col("mark"), "equals_mark")
        .when(F.col("created_at") < F.col("mark"), "late")
    )
    return (
        joined.select("table_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("table_name", "reason")
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
    )

