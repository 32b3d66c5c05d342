"""Staging tables as the warehouse receives them.

Each staging table is a change log: a row is a full image of one entity as of
``created_at``; ``landed_at`` says when it reached staging. Reading casts every
column to its declared type, so a schema drift upstream fails loudly instead of
leaking into the layers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow import schemas
from lodgeflow.session import configure


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None
) -> DataFrame:
    """Read a parquet table and cast it to ``schema`` (only ``columns`` if given).

    The explicit projection keeps column pruning intact: only the named
    columns reach the parquet reader's ``ReadSchema``.
    """
    wanted = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in wanted])


@dataclass(frozen=True)
class Staging:
    """The folder holding the staging tables ``bookings``, ``hosts``, ``listings``
    and ``control_table`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str, with_landed_at: bool = True) -> DataFrame:
        """A staging change log with declared types, ``landed_at`` included."""
        base = schemas.ENTITIES[name].schema
        schema = schemas.with_landed_at(base) if with_landed_at else base
        return scan_table(self.spark, self.path(name), schema)

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def hosts(self) -> DataFrame:
        return self.table("hosts")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    def visible(self, name: str, as_of) -> DataFrame:
        """Rows that had landed by ``as_of``: what a load at that time sees."""
        return self.table(name).where(F.col("landed_at") <= F.lit(as_of))

    def control_table(self) -> DataFrame:
        return read_control_table(self.spark, self.path("control_table"))


def read_control_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored load watermarks ``(wf_name, last_processed_at)``, as stored."""
    return scan_table(spark, path, schemas.CONTROL)
