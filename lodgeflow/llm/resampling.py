"""Documents drawn so that their words are distributed like those of target texts.

Word runs are hashed into a fixed number of buckets. A bucket that is common in
the target texts and rare in the documents has a high gain; a document's weight
is the mean gain of its runs. Adding Gumbel noise to the weights and taking the
highest sums draws documents by importance, without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8
from lodgeflow.session import new_workspace

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
RUN_WORDS = 1
DRAWN_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

#: Texts are scanned in pieces of about this size, which bounds a dictionary's memory.
DICTIONARY_BYTES = 2_000_000
_CRC_POLYNOMIAL = 0xEDB88320
_SPACE = np.array([zlib.crc32(b" ")])

# Digits, letters and all bytes beyond ASCII belong to words; the rest delimits them.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else ord(" ") for b in bytes(range(256)).lower()
)


def transformed(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given as one row of 256 results per byte."""
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


@cache
def zero_bytes(doublings: int) -> np.ndarray:
    """What appending ``2 ** doublings`` zero bytes does to a CRC."""
    if doublings:
        half = zero_bytes(doublings - 1)
        return transformed(half, half)
    values = np.arange(256) << 8 * np.arange(4)[:, None]
    for _ in range(8):
        values = values >> 1 ^ (values & 1) * _CRC_POLYNOMIAL
    return values


def joined_crcs(left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
    """CRCs of strings put together from two parts, from the parts' CRCs."""
    for bit in range(int(right_lengths.max(initial=0)).bit_length()):
        left = np.where(right_lengths >> bit & 1, transformed(zero_bytes(bit), left), left)
    return left ^ right


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about :data:`DICTIONARY_BYTES`, cut at delimiters only."""
    at = 0
    while len(text) - at > DICTIONARY_BYTES:
        cut = text.find(b" ", at + DICTIONARY_BYTES)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def scan(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC and length of every word of each text, in order.

    The dictionary holds the distinct words between their delimiters, so the
    automaton finds each word once and as a whole.
    """
    words = list(set().union(*(text.split() for text in texts)))
    crcs = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    automaton = ahocorasick.Automaton()
    for number, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", number)
    if words:
        automaton.make_automaton()
    for text in texts:
        matches = automaton.iter(f" {text.decode('latin-1')} ") if words else ()
        found = np.fromiter((number for _, number in matches), np.int64)
        yield crcs[found], lengths[found]


def word_payloads(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """CRCs and lengths of the words of every text; A-Z count as a-z."""
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in texts]
    waiting: list[tuple[int, bytes]] = []

    def flush() -> None:
        for (number, _), payloads in zip(waiting, scan([piece for _, piece in waiting])):
            found[number].append(payloads)
        waiting.clear()

    size = 0
    for number, text in enumerate(texts):
        for piece in pieces(text.translate(_WORD_BYTES)):
            waiting.append((number, piece))
            size += len(piece)
            if size >= DICTIONARY_BYTES:
                flush()
                size = 0
    flush()
    return [tuple(np.concatenate(part) for part in zip(*parts)) for parts in found]


def run_buckets(crcs: np.ndarray, lengths: np.ndarray, run_words: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of up to ``run_words`` words, joined by one space each."""
    runs, found = crcs, [crcs % buckets]
    for more in range(1, run_words):
        spaced = joined_crcs(runs[:-1], _SPACE, np.array([1]))
        runs = joined_crcs(spaced, crcs[more:], lengths[more:])
        found.append(runs % buckets)
    return np.concatenate(found)


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``texts`` has a column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for crcs, lengths in word_payloads(utf8(batch.column("text"))):
                total += np.bincount(run_buckets(crcs, lengths, run_words, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = map_batches(texts.select("text"), count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each bucket's share of the targets to its share of the documents, in thousandths."""
    n, s, t = len(documents), float(documents.sum()), float(targets.sum())
    ratios = ((targets + 1.0) * (s + n)) / ((documents + 1.0) * (t + n))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, run_words: int = RUN_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for rows of ``(doc_id, text)``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for crcs, lengths in word_payloads(utf8(batch.column("text"))):
                found = run_buckets(crcs, lengths, run_words, len(gains))
                rows.append((len(crcs), len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight"]
            )

    return map_batches(documents, weigh, "doc_id long, n_words long, n_features long, weight long")


def with_rank(scores: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scores`` with the place of each drawn row, from 1; other rows have NULL.

    Scores are whole numbers from a range that the noise and the gains bound,
    so the number of rows per score is a small table. It gives the lowest drawn
    score and how many rows lie above each score. Only rows of equal score are
    then sorted together.
    """
    spark = scores.sparkSession
    open_to_draw = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    sizes = sorted(
        ((r["score"], r["count"]) for r in scores.where(open_to_draw).groupBy("score").count().collect()), reverse=True
    )
    wanted = sum(count for _, count in sizes) * percent // 100
    above, taken = [], 0
    for score, count in sizes:
        if taken >= wanted:
            break
        above.append((score, taken))
        taken += count
    if not above:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    reached = F.coalesce(open_to_draw & (F.col("score") >= above[-1][0]), F.lit(False))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    placed = (
        scores.where(reached)
        .withColumn("rank", within)
        .join(F.broadcast(spark.createDataFrame(above, "score long, above long")), "score")
        .withColumn("rank", F.col("rank") + F.col("above"))
        .select(*scores.columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    )
    return placed.unionByName(scores.where(~reached).withColumn("rank", F.lit(None).cast("long")))


def resample(
    documents: DataFrame,
    targets: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)``, one row per document.

    ``percent`` of the documents with at least ``min_words`` words are drawn:
    those with a ``rank``. ``targets`` has a column ``text``. The noise depends
    on ``seed`` and the id alone, so a repeated run draws the same documents.
    A NULL or empty text has weight 0. A row with a NULL id has no score and is
    never drawn. Rows that share an id share their noise; each counts as a
    document. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = id_and_text(documents, id_col, text_col)
    gains = bucket_gains(bucket_counts(rows, run_words, buckets), bucket_counts(targets, run_words, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    folder = new_workspace(spark, "resampling")
    weighted = document_weights(rows, gains, run_words)
    weighted.withColumn("score", (F.col("weight") + noise).cast("long")).write.parquet(f"{folder}/scores")
    return with_rank(spark.read.parquet(f"{folder}/scores"), percent, min_words)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for training because they read like the benchmark's texts."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
