"""Shared ways to read tables and to run per-document work in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import send_library

#: Rows per Arrow batch. A row may hold megabytes (a text, a tile of vectors), so batches are small.
BATCH_ROWS = 128


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` with batches small enough for very long texts."""
    send_library(frame.sparkSession.sparkContext.applicationId)
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return frame.mapInArrow(work, schema)


def id_and_text(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``(doc_id, text)``: other columns, whatever their names, stay out of the way."""
    return frame.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, NULL as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Maximal runs of bytes other than the six ASCII white-space characters."""
    return text.split()


class Remembered(dict):
    """``table[key]`` calls ``make(key)`` once per distinct key and keeps the answer.

    The table is emptied by :meth:`trim` when it outgrows ``limit`` entries, so
    memory stays bounded however many distinct keys a task meets.
    """

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
