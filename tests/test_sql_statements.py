"""Staging queries against their plain-SQL statements, run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from lodgeflow.plans import changelog, profiles

CASES = {
    "control_table_scan": (profiles.control_table_scan, profiles.CONTROL_TABLE_SCAN_SQL),
    "control_watermark_lookup": (profiles.control_watermark_lookup, profiles.CONTROL_WATERMARK_LOOKUP_SQL),
    "bookings_since_control_watermark": (
        profiles.bookings_since_control_watermark,
        profiles.BOOKINGS_SINCE_CONTROL_WATERMARK_SQL,
    ),
    "staging_duplicate_keys": (profiles.staging_duplicate_keys, profiles.STAGING_DUPLICATE_KEYS_SQL),
    "conflicting_versions_report": (
        profiles.conflicting_versions_report,
        profiles.CONFLICTING_VERSIONS_REPORT_SQL,
    ),
    "status_spelling_report": (profiles.status_spelling_report, profiles.STATUS_SPELLING_REPORT_SQL),
    "country_name_variants": (profiles.country_name_variants, profiles.COUNTRY_NAME_VARIANTS_SQL),
    "top_listings_by_booking_rows": (
        profiles.top_listings_by_booking_rows,
        profiles.TOP_LISTINGS_BY_BOOKING_ROWS_SQL,
    ),
    "monthly_active_listings": (profiles.monthly_active_listings, profiles.MONTHLY_ACTIVE_LISTINGS_SQL),
    "booking_lead_time_histogram": (
        profiles.booking_lead_time_histogram,
        profiles.BOOKING_LEAD_TIME_HISTOGRAM_SQL,
    ),
    "status_funnel": (profiles.status_funnel, profiles.STATUS_FUNNEL_SQL),
    "cancellation_timing": (profiles.cancellation_timing, profiles.CANCELLATION_TIMING_SQL),
    "orphan_bookings": (profiles.orphan_bookings, profiles.ORPHAN_BOOKINGS_SQL),
    "landing_delay_profile": (profiles.landing_delay_profile, profiles.LANDING_DELAY_PROFILE_SQL),
    "bookings_as_of": (changelog.bookings_as_of, changelog.BOOKINGS_AS_OF_SQL),
    "booking_revenue_measures": (changelog.booking_revenue_measures, changelog.BOOKING_REVENUE_MEASURES_SQL),
    "host_history_from_changes": (changelog.host_history, changelog.HOST_HISTORY_FROM_CHANGES_SQL),
    "listing_history_from_changes": (changelog.listing_history, changelog.LISTING_HISTORY_FROM_CHANGES_SQL),
    "listings_without_host": (changelog.listings_without_host, changelog.LISTINGS_WITHOUT_HOST_SQL),
    "host_portfolio_size": (changelog.host_portfolio_size, changelog.HOST_PORTFOLIO_SIZE_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
    return v


def _sorted(rows):
    return sorted(
        (tuple(_norm(x) for x in r) for r in rows),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("bookings", "hosts", "listings", "control_table"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    got = _sorted(query(spark, folder).collect())
    want = _sorted(duck.execute(sql).fetchall())
    assert got == want
