"""Seed lookups: small CSV tables with declared column types, read by Spark."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow import schemas
from lodgeflow.session import few_rows


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a seed CSV with a header; a value that does not fit ``schema`` fails the read. Empty fields are NULL."""
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", enforceSchema=False)


def load_booking_status(spark: SparkSession) -> DataFrame:
    """The eight booking statuses with their category and flags.

    This seed ships inside the package. Its lines go to Spark with the plan, so
    executors need no path to it, and are parsed there by the declared types.
    """
    header, *lines = resources.files("lodgeflow.seeds").joinpath("dim_booking_status.csv").read_text().splitlines()
    fields = schemas.BOOKING_STATUS.fields
    if header != ",".join(f.name for f in fields):
        raise ValueError(f"unexpected seed header {header!r}")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    rows = few_rows(spark, [(line,) for line in lines], T.StructType().add("line", "string"))
    return rows.select(F.from_csv("line", types, {"mode": "FAILFAST"}).alias("row")).select("row.*")
