"""Histories on two time axes against the history rebuilt at every single time of knowledge."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lodgeflow.operators.bitemporal import bitemporal_history
from lodgeflow.operators.scd2 import history_from_changes
from lodgeflow.plans import changelog

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
COLUMNS = "id long, place string, n int, created_at timestamp, landed_at timestamp"


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def test_every_known_state_is_the_history_of_the_rows_landed_by_then(spark):
    draw = random.Random(3)
    rows = [
        (
            draw.choice([None, *range(40)]),
            draw.choice(["a", "b", None]),
            draw.choice([1, None]),
            day(draw.choice([None, *range(9)])),
            day(draw.randrange(12)),
        )
        for _ in range(500)
    ]
    changes = spark.createDataFrame(rows + rows[:50], COLUMNS)
    found = bitemporal_history(changes, "id", ["place", "n"]).cache()
    values = ["id", "place", "n", "valid_from", "valid_to"]
    for known in range(13):
        at = F.lit(day(known))
        held = found.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
        expected = history_from_changes(changes.where(F.col("landed_at") <= at), "id", ["place", "n"])
        assert sorted(map(repr, held.select(values).collect())) == sorted(map(repr, expected.select(values).collect()))
    # A version that stands unchanged is one row, not one per time of knowledge.
    assert found.where("known_from >= known_to").isEmpty()
    known = found.select(*values, "known_from", "known_to").collect()
    assert not {r[:5] + (r.known_to,) for r in known} & {r[:6] for r in known}


def test_late_row_splits_a_version(spark):
    changes = spark.createDataFrame(
        [(1, "a", 1, day(0), day(0)), (1, "a", 1, day(4), day(4)), (1, "b", 1, day(2), day(6))], COLUMNS
    )
    found = bitemporal_history(changes, "id", ["place", "n"]).orderBy("valid_from", "known_from").collect()
    stamps = lambda r: tuple(None if t is None else t.astimezone(UTC) for t in r[3:])
    assert [(r.place, *stamps(r)) for r in found] == [
        ("a", day(0), None, day(0), day(6)),
        ("a", day(0), day(2), day(6), None),
        ("b", day(2), day(4), day(6), None),
        ("a", day(4), None, day(6), None),
    ]


def test_no_rows(spark):
    assert bitemporal_history(spark.createDataFrame([], COLUMNS), "id", ["place", "n"]).isEmpty()


def test_open_rows_are_the_listing_history(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        standing = changelog.listing_history_bitemporal(spark, folder).where("known_to IS NULL")
        expected = changelog.listing_history(spark, folder).drop("is_current")
        found = standing.select(expected.columns)
        assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
