"""What each quality filter removes, for every order in which the filters may run.

A document only matters through the set of filters that it fails. Spark counts
documents per set; all orders are then worked out from these few counts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.batches import map_batches, read_table, utf8, words_of
from lodgeflow.session import new_workspace

#: The filters, by letter: few words, repeated words, many capitals, symbols, copies of another text.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COPY = 1 << FILTERS.index("E")

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: bytes) -> int:
    """Bit i is set if the text itself fails filter i; copies are found elsewhere."""
    words = words_of(text)
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text.decode()),
        len(text) != len(text.translate(None, SYMBOLS)),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def judged(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, text_key, mask)`` for rows of ``(doc_id, part, text)``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            keys = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    pa.array(keys, pa.binary()),
                    pa.array([failed_filters(text) for text in texts], pa.int32()),
                ],
                names=["doc_id", "part", "text_key", "mask"],
            )

    return map_batches(documents, judge, "doc_id long, part string, text_key binary, mask int")


@cache
def removals(mask: int, filters: int) -> list[tuple[int, int, int]]:
    """``(step, first, end)``: the ranks of all orders in which a document failing ``mask`` goes at ``step``.

    Orders are ranked lexicographically, so those with the same beginning are
    neighbours. A document goes at a step if the beginning consists of filters
    that it passes and then one that it fails.
    """
    found = []

    def extend(rest: tuple[int, ...], first: int) -> None:
        width = math.factorial(len(rest) - 1)
        for digit, chosen in enumerate(rest):
            start = first + digit * width
            if mask >> chosen & 1:
                found.append((filters - len(rest), start, start + width))
            elif len(rest) > 1:
                extend(rest[:digit] + rest[digit + 1 :], start)

    extend(tuple(range(filters)), 0)
    return found


def audit_counts(counts: dict[int, tuple[int, int, int]], letters: str = FILTERS) -> pd.DataFrame:
    """All orders and steps, from ``{mask: (documents, good ones, toxic ones)}``.

    Every interval of orders adds its counts at its first rank and takes them
    away at its end; running sums over the ranks give the totals per order.
    """
    n = len(letters)
    orders = np.array(list(permutations(range(n))))
    changes = np.zeros((3, n, len(orders) + 1), np.int64)
    fails, alone = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for mask, found in counts.items():
        for step, first, end in removals(mask, n):
            changes[:, step, first] += found
            changes[:, step, end] -= found
        failed = [f for f in range(n) if mask >> f & 1]
        fails[failed] += found[0]
        if len(failed) == 1:
            alone[failed] += found[0]
    removed, good, toxic = changes.cumsum(axis=2)[:, :, :-1].transpose(0, 2, 1)
    total = sum(found[0] for found in counts.values())
    by_filter = np.array([removed[orders == f].sum() for f in range(n)])
    names = ["".join(letters[f] for f in order) for order in orders]
    return pd.DataFrame(
        {
            "filter_order": np.repeat(names, n),
            "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
            "kept": (total - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": by_filter[orders].ravel(),
        }
    )


def filter_orders(
    documents: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts per part, filter order and step; every part has a row for each of them.

    ``kept`` and ``removed`` count documents after and at the step,
    ``redundant`` those that fail the step's filter but went earlier,
    ``unique_fails`` those that fail only this filter, ``good_lost`` and
    ``toxic_lost`` the removed ones labelled ``quality`` or ``toxic``, and
    ``shapley`` what the filter removes over all orders together.

    A NULL text counts as empty and a NULL part as the empty string. A text is a
    copy if a smaller id has the same one; rows that share an id do not make
    each other copies, and a row with a NULL id never is one. Where an id has
    several labels, one that is set counts. No documents give no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(text_col).cast("string").alias("text"),
    )
    folder = new_workspace(spark, "filter-audit")
    judged(rows).write.parquet(f"{folder}/judged")
    found = spark.read.parquet(f"{folder}/judged")
    # The join is on text and id, so that a text with very many copies spreads over all tasks.
    originals = found.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copied = F.col("original").isNull() & F.col("doc_id").isNotNull()
    counts = (
        found.join(originals, ["text_key", "doc_id"], "left")
        .join(marked, "doc_id", "left")
        .groupBy("part", (F.col("mask") + F.when(copied, COPY).otherwise(0)).alias("mask"))
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )

    def audit(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        found = {r.mask: (r.n, r.good, r.toxic) for r in group.itertuples()}
        result = audit_counts(found)
        result.insert(0, "part", key[0])
        return result

    return counts.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """How the quality filters overlap on the documents of each language, to choose which to run and in what order."""
    return filter_orders(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
