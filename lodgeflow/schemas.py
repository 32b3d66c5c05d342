"""Declared schemas and column groups of the staging tables and derived layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("booking_date", T.DateType()),
        T.StructField("nights_booked", T.IntegerType()),
        T.StructField("booking_amount", T.DecimalType(12, 2)),
        T.StructField("cleaning_fee", T.DecimalType(12, 2)),
        T.StructField("service_fee", T.DecimalType(12, 2)),
        T.StructField("booking_status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

HOSTS = T.StructType(
    [
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_since", T.DateType()),
        T.StructField("is_superhost", T.BooleanType()),
        T.StructField("response_rate", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("bathrooms", T.DecimalType(3, 1)),
        T.StructField("price_per_night", T.DecimalType(12, 2)),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CONTROL = T.StructType(
    [
        T.StructField("wf_name", T.StringType()),
        T.StructField("last_processed_at", T.TimestampType()),
    ]
)

BOOKING_STATUS = T.StructType(
    [
        T.StructField("booking_status_key", T.IntegerType()),
        T.StructField("booking_status", T.StringType()),
        T.StructField("status_category", T.StringType()),
        T.StructField("is_completed", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

LANDED_AT = T.StructField("landed_at", T.TimestampType())


def with_landed_at(schema: T.StructType) -> T.StructType:
    """The staging form of a schema: its columns plus ``landed_at``."""
    return T.StructType(list(schema.fields) + [LANDED_AT])


@dataclass(frozen=True)
class Entity:
    """What the layers need to know about one staging table."""

    name: str
    key: str
    schema: T.StructType
    # Columns a silver upsert overwrites on a matched key; the rest stay as
    # first inserted.
    silver_updates: tuple[str, ...]
    # Columns whose change opens a new type-2 version.
    checked: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.columns if c not in (self.key, "created_at")]


BOOKING = Entity(
    name="bookings",
    key="booking_id",
    schema=BOOKINGS,
    silver_updates=(
        "nights_booked",
        "booking_amount",
        "cleaning_fee",
        "service_fee",
        "booking_status",
    ),
)

HOST = Entity(
    name="hosts",
    key="host_id",
    schema=HOSTS,
    silver_updates=("host_name", "host_since", "is_superhost", "response_rate"),
    checked=("host_name", "is_superhost", "response_rate"),
)

LISTING = Entity(
    name="listings",
    key="listing_id",
    schema=LISTINGS,
    silver_updates=(
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night",
    ),
    checked=(
        "host_id",
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night",
    ),
)

ENTITIES = {e.name: e for e in (BOOKING, HOST, LISTING)}

# Workflow names under which the gold loads keep their watermarks.
GOLD_WORKFLOWS = ("dim_host", "dim_listing", "fct_bookings")
