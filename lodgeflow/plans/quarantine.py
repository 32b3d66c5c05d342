"""A gate in front of the bookings load: bad rows wait in quarantine, all others load.

``quarantine_bookings`` keeps every row ever held, with its reason and the run
that held it. ``quarantine_releases`` keeps the listings that rows waited for,
with the run by which they had landed. Both tables only grow by appends, so a
run's cost follows its new rows; a held row's release is found by joining them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.increments import EMPTY_TABLE_MARK, filter_high_water_mark
from lodgeflow.operators.joins import lookup_with_default
from lodgeflow.plans import layers
from lodgeflow.plans.refresh import Refresh, _from_iso, _iso, bronze_table, silver_table
from lodgeflow.sources.seeds import load_booking_status
from lodgeflow.sources.store import Load

HELD = "quarantine_bookings"
RELEASES = "quarantine_releases"


def judged(bookings: DataFrame, listings: DataFrame, status: DataFrame) -> DataFrame:
    """``bookings`` with the first ``reason`` to hold each row, NULL for a good one.

    ``null_key``: no booking_id. ``unknown_status``: the status is NULL or
    equals none in ``status`` exactly. ``unknown_listing``: the listing_id is NULL
    or not in ``listings``. Repeated rows are judged alike and all kept.
    """
    known = listings.where("listing_id IS NOT NULL").select("listing_id").distinct().withColumn("_known", F.lit(True))
    rows = lookup_with_default(bookings, status, "booking_status", "booking_status_key", -1, alias="_status")
    reason = (
        F.when(F.col("booking_id").isNull(), "null_key")
        .when(F.col("_status") == -1, "unknown_status")
        .when(F.col("_known").isNull(), "unknown_listing")
    )
    return rows.join(known, "listing_id", "left").select(*bookings.columns, reason.alias("reason"))


def waiting(held: DataFrame) -> DataFrame:
    """Held rows that a listing can still release, or has released."""
    return held.where("reason = 'unknown_listing' AND listing_id IS NOT NULL")


def with_release(held: DataFrame, releases: DataFrame | None) -> DataFrame:
    """Held rows with ``released_at``, NULL if nothing released them.

    A row is held only while its listing is unknown, and a listing becomes known
    once, so all rows that wait for a listing leave at the same run.
    """
    if releases is None:
        return held.withColumn("released_at", F.lit(None).cast("timestamp"))
    stay = held.where("NOT (reason = 'unknown_listing' AND listing_id IS NOT NULL)")
    released = waiting(held).join(releases, "listing_id", "left").select(*held.columns, "released_at")
    return released.unionByName(stay.withColumn("released_at", F.lit(None).cast("timestamp")))


class GatedRefresh(Refresh):
    """Warehouse runs that hold bad bookings rows back and load waiting ones once their listing has landed.

    Each row is judged once, in the first run that sees it. A released row loads
    whatever its ``created_at``, but never replaces a newer version of its booking.
    """

    def _bronze_increment(self, entity: schemas.Entity, run_at, visible_until) -> Load:
        if entity is not schemas.BOOKING:
            return super()._bronze_increment(entity, run_at, visible_until)
        before, gate = self.store.current(bronze_table(entity)), self.store.current(HELD)
        arrived = self._visible(entity, visible_until)
        if gate is not None:
            arrived = arrived.where(F.col("landed_at") > layers.ts(_from_iso(gate.metrics["judged_until"])))
        listings = self._visible(schemas.LISTING, visible_until)
        rows = judged(arrived, listings, load_booking_status(self.spark))
        mark = (_from_iso(before.metrics["next_mark"]) or EMPTY_TABLE_MARK) if before else None
        good = rows.where("reason IS NULL").select(*entity.columns)
        if mark is not None:
            good = filter_high_water_mark(good, "created_at", mark)
        if gate is not None:
            good = good.unionByName(self._released(listings, run_at).select(*entity.columns))
        held = rows.where("reason IS NOT NULL").withColumn("quarantined_at", layers.ts(run_at))
        load = self.store.append(held, HELD, run_at, ())
        self.store.stage(load.measured(judged_until=_iso(visible_until)), "quarantine")
        return self._append(layers.add_ingest_metadata(good, run_at), entity, run_at, mark)

    def _released(self, listings: DataFrame, run_at: dt.datetime) -> DataFrame:
        """Rows held by earlier runs whose listing is now in ``listings``; logs the release."""
        held = waiting(self.store.read(HELD))
        due, before = held.select("listing_id").distinct(), self.store.read(RELEASES)
        if before is not None:
            due = due.join(before, "listing_id", "left_anti")
        due = due.join(listings, "listing_id", "left_semi").withColumn("released_at", layers.ts(run_at))
        self.store.stage(self.store.append(due, RELEASES, run_at, ()), "quarantine")
        return held.join(self.store.read(RELEASES).where(F.col("released_at") == layers.ts(run_at)), "listing_id", "left_semi")

    def _silver_increment(self, entity: schemas.Entity, run_at) -> Load:
        before = self.store.current(silver_table(entity))
        if entity is not schemas.BOOKING or before is None:
            return super()._silver_increment(entity, run_at)
        bronze = self.store.read(bronze_table(entity))
        increment = layers.silver_increment(bronze, _from_iso(before.metrics["silver_mark"]))
        # Among all versions of a booking the newest counts; one that an earlier load brought is in silver already.
        newest = layers.silver_increment(
            layers.newest_versions(bronze, increment, entity), _from_iso(before.metrics["silver_mark"])
        )
        load = self._to_silver(newest, entity, run_at)
        return load.measured(increment_rows=increment.count(), silver_mark=_iso(run_at))
