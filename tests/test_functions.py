"""Column expressions: calendar, keys and measures on edge dates and values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeflow import functions as lf
from lodgeflow.functions.keys import packed_keys, unpacked_keys
from lodgeflow.plans.layers import dim_date


def test_calendar_edges(spark):
    days = ["2020-02-29", "2021-01-03", "2021-03-31", "2021-04-01"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    rows = df.select(
        lf.date_key("d").alias("key"),
        lf.day_of_week("d").alias("dow"),
        lf.day_name("d").alias("day"),
        lf.month_name("d").alias("month"),
        lf.week_of_year("d").alias("week"),
        lf.is_weekend("d").alias("weekend"),
        lf.fiscal_year("d").alias("fy"),
    ).collect()
    got = {r.key: r for r in rows}
    assert got[20200229].day == "Saturday" and got[20200229].weekend and got[20200229].dow == 7
    assert got[20210103].week == 53 and got[20210103].day == "Sunday" and got[20210103].dow == 1
    assert got[20210331].fy == 2020 and got[20210331].month == "March"
    assert got[20210401].fy == 2021 and not got[20210401].weekend


def test_weekend_is_false_for_null(spark):
    df = spark.createDataFrame([(None,)], "d date")
    assert df.select(lf.is_weekend("d").alias("w")).first().w is False


def test_dim_date_range(spark):
    cal = dim_date(spark)
    assert cal.count() == 4017
    bounds = cal.agg(F.min("full_date"), F.max("full_date")).first()
    assert bounds[0] == dt.date(2020, 1, 1) and bounds[1] == dt.date(2030, 12, 30)
    assert cal.select("date_key").distinct().count() == 4017


def test_surrogate_key_matches_md5_text(spark):
    ts = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, ts), (None, ts)], "k bigint, t timestamp")
    keys = df.select(lf.surrogate_key(F.col("k"), lf.timestamp_text("t")).alias("s")).collect()
    assert keys[0].s == hashlib.md5(b"1-2024-01-10 00:00:00").hexdigest()
    assert keys[1].s == hashlib.md5(b"_dbt_utils_surrogate_key_null_-2024-01-10 00:00:00").hexdigest()
    sid = df.limit(1).select(lf.scd_id("k", "t").alias("s")).first().s
    assert sid == hashlib.md5(b"1|2024-01-10 00:00:00").hexdigest()


def test_measures_round_half_up_and_nulls(spark):
    rows = [
        (Decimal("2.01"), 2, Decimal("0.00"), Decimal("0.00")),
        (Decimal("100.00"), 3, Decimal("10.00"), Decimal("5.00")),
        (Decimal("50.00"), 0, None, Decimal("5.00")),
        (None, None, Decimal("1.00"), Decimal("1.00")),
    ]
    df = spark.createDataFrame(rows, "a decimal(12,2), n int, c decimal(12,2), s decimal(12,2)")
    out = df.select(
        lf.total_revenue("a", "c", "s").alias("t"), lf.per_night("a", "n").alias("p")
    ).collect()
    assert [r.p for r in out] == [Decimal("1.01"), Decimal("33.33"), None, None]
    assert [r.t for r in out] == [Decimal("2.01"), Decimal("115.00"), None, None]
    types = dict(df.select(lf.total_revenue("a", "c", "s").alias("t"), lf.per_night("a", "n").alias("p")).dtypes)
    assert types == {"t": "decimal(14,2)", "p": "decimal(13,2)"}


def test_packed_keys_are_half_as_long_and_unpack_to_the_same_text(spark):
    rows = spark.range(20).select(F.when(F.col("id") > 0, lf.surrogate_key("id")).alias("key"), "id", F.lit("ab").alias("other"))
    packed = packed_keys(rows, ["key", "absent"])
    assert packed.dtypes == [("key", "binary"), ("id", "bigint"), ("other", "string")]
    assert packed.agg(F.max(F.length("key"))).first()[0] == 16
    assert packed_keys(packed, ["key"]).collect() == packed.collect(), "packing again changes nothing"
    assert unpacked_keys(packed, ["key", "other"]).collect() == rows.collect()
