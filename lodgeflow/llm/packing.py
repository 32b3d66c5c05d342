"""Packing of documents into as few fixed-length training sequences as possible.

The plan needs only how many pieces there are of each length, a table that is
as long as a sequence however many documents there are. Lengths that fill a
sequence exactly are combined first; Spark then deals the pieces out.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8
from lodgeflow.llm.token_ids import VOCABULARY_FILE, encode_document, word_encoder
from lodgeflow.session import new_workspace

SEQUENCE_TOKENS = 2048
#: Pieces of one length are numbered in this many groups, so that a length
#: shared by a large part of all pieces still spreads over many tasks.
NUMBERING_GROUPS = 256


@dataclass
class Pattern:
    """``times`` sequences, each holding one piece of every length listed."""

    lengths: tuple[int, ...]
    times: int


class ComplementIndex:
    """Finds one, two or three available lengths with an exact sum.

    ``available[n]`` is the number of pieces of length n still free. Pair sums
    are looked up as complements in the availability table, triples as a first
    length plus a pair.
    """

    def __init__(self, available: np.ndarray):
        self.available = available

    def single(self, gap: int) -> tuple[int, ...] | None:
        return (gap,) if self.available[gap] else None

    def pair(self, gap: int, most: int | None = None) -> tuple[int, ...] | None:
        """The pair with the longest first length, at most ``most``."""
        top = min(gap - 1, most or gap)
        low = (gap + 1) // 2
        if top < low:
            return None
        longer = self.available[low : top + 1]
        shorter = self.available[gap - top : gap - low + 1][::-1]
        both = (longer > 0) & (shorter > 0)
        if 2 * low == gap and self.available[low] < 2:
            both[0] = False
        found = np.flatnonzero(both)
        if not len(found):
            return None
        first = low + int(found[-1])
        return first, gap - first

    def triple(self, gap: int) -> tuple[int, ...] | None:
        for first in np.flatnonzero(self.available[: gap - 1])[::-1].tolist():
            if 3 * first < gap:
                return None
            self.available[first] -= 1
            rest = self.pair(gap - first, first)
            self.available[first] += 1
            if rest:
                return first, *rest
        return None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        return self.single(gap) or self.pair(gap) or self.triple(gap)


def plan_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that use every piece once.

    From the longest length down, a piece is joined by lengths that fill its
    gap exactly, as many times as the counts allow; each step uses up a length,
    so there are few patterns. What has no exact complement is packed by best
    fit: the longest free length that fits goes in until none does.
    """
    available = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        available[length] = count
    patterns = []

    def take(lengths: tuple[int, ...]) -> None:
        times = min(int(available[n]) // lengths.count(n) for n in set(lengths))
        for n in lengths:
            available[n] -= times
        patterns.append(Pattern(lengths, times))

    if available[capacity]:
        take((capacity,))
    index = ComplementIndex(available)
    for length in range(capacity - 1, 0, -1):
        while available[length]:
            available[length] -= 1
            rest = index.exact(capacity - length)
            available[length] += 1
            if rest is None:
                break
            take((length, *rest))
    while True:
        free = np.flatnonzero(available).tolist()
        if not free:
            return patterns
        lengths, gap = [], capacity
        left = available[free]
        while at := bisect_right(free, gap):
            while at and not left[at - 1]:
                at -= 1
            if not at:
                break
            lengths.append(free[at - 1])
            left[at - 1] -= 1
            gap -= free[at - 1]
        take(tuple(lengths))


def slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first number, end number, first sequence, offset)`` of every pattern place."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            first = used.get(length, 0)
            used[length] = first + pattern.times
            rows.append((length, first, first + pattern.times, sequence, offset))
            offset += length
        sequence += pattern.times
    return rows


def document_pieces(
    documents: DataFrame, vocabulary_path: str, capacity: int, id_col: str, text_col: str
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents cut where they exceed a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids = encode_document(text, encoder)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return map_batches(
        id_and_text(documents, id_col, text_col),
        cut,
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place of every piece: ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    Every document ends with the closing id; a NULL or empty text is that id
    alone. Only documents longer than ``capacity`` are cut. Repeated rows and
    NULL ids are packed like any other; other columns are ignored; an empty
    table gives no rows.
    """
    spark = documents.sparkSession
    path = new_workspace(spark, "pieces")
    document_pieces(documents, vocabulary_path, capacity, id_col, text_col).withColumn(
        "numbering_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS))
    ).write.parquet(path)
    pieces = spark.read.parquet(path)

    group_sizes = pieces.groupBy("length", "numbering_group").count()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        slots(plan_patterns(counts, capacity)),
        "length long, first_number long, end_number long, first_sequence long, offset long",
    )

    earlier = Window.partitionBy("length").orderBy("numbering_group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = group_sizes.select(
        "length", "numbering_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("length", "numbering_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        pieces.withColumn("number", F.row_number().over(within) - 1)
        .join(bases, ["length", "numbering_group"])
        .withColumn("number", F.col("number") + F.col("base"))
    )
    # At most a few rows per length, and no more lengths than a sequence has tokens.
    return (
        numbered.join(F.broadcast(places), "length")
        .where((F.col("number") >= F.col("first_number")) & (F.col("number") < F.col("end_number")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.col("number") - F.col("first_number")).alias("sequence_id"),
            "offset",
        )
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when the corpus is packed into training sequences."""
    return pack_documents(
        read_table(spark, folder, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )
