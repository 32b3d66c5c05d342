"""Repetition rules: how much of a text lies in repeated passages and lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8, words_of

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: Window length in words -> largest share of a clean text's word bytes that may
#: lie in windows found twice or more. Short windows repeat by chance in any
#: long text, so they get more room.
MAX_COVERAGE = {4: 0.50, 8: 0.30, 16: 0.25}
#: Largest share of word bytes on lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.30
#: Largest number of symbol characters per word.
MAX_SYMBOLS_PER_WORD = 0.5

_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Repetition:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    coverage: dict[int, float]
    line_coverage: float

    @property
    def base_failed(self) -> bool:
        return (
            self.n_words < MIN_WORDS
            or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words
        )

    @property
    def kept(self) -> bool:
        return not (
            self.base_failed
            or self.line_coverage > MAX_LINE_COVERAGE
            or self.n_symbols > MAX_SYMBOLS_PER_WORD * self.n_words
            or any(self.coverage[n] > most for n, most in MAX_COVERAGE.items())
        )


def in_repeated_windows(hashes: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words whose hash occurs twice or more."""
    covered = np.zeros(n_words + 1, np.int64)
    if len(hashes) > 1:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        starts = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + length, -1)
    return np.cumsum(covered)[:-1] > 0


def measure(text: bytes) -> Repetition:
    """All repetition measures of one text.

    Window hashes of 2, 4, 8 and 16 words are built by doubling: the hash of
    2n words is that of the first n, times a power, plus that of the next n.
    """
    words = words_of(text)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    total = int(sizes.sum())
    rolling = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    coverage, repeated, power, length = {}, 0, _BASE, 1
    with np.errstate(over="ignore"):
        while length < max(MAX_COVERAGE):
            rolling = rolling[:-length] * power + rolling[length:] if len(rolling) > length else rolling[:0]
            power, length = power * power, 2 * length
            if length in MAX_COVERAGE:
                inside = in_repeated_windows(rolling, length, n)
                coverage[length] = float(sizes[inside].sum()) / total if total else 0.0
                if length == WINDOW:
                    repeated = int(inside.sum())
    seen: set[bytes] = set()
    repeated_lines = repeated_bytes = 0
    for line in text.split(b"\n"):
        if not line.strip():
            continue
        if line in seen:
            repeated_lines += 1
            repeated_bytes += sum(map(len, line.split()))
        seen.add(line)
    joined = np.frombuffer(b"".join(words), np.uint8)
    return Repetition(
        n_words=n,
        word_chars=int(np.count_nonzero((joined & 0xC0) != 0x80)),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=repeated_lines,
        n_repeat_words=repeated,
        coverage=coverage,
        line_coverage=repeated_bytes / total if total else 0.0,
    )


def repetition_report(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Repetition measures and verdict, one row per input row.

    A NULL text counts as empty; a text under 20 words always fails. Repeated
    rows and NULL ids give a row each; other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text) for text in utf8(batch.column("text"))]
            arrays = [pa.array([getattr(x, name) for x in found], pa.int64()) for name in names]
            arrays += [
                pa.array([x.base_failed for x in found], pa.bool_()),
                pa.array([x.kept for x in found], pa.bool_()),
                pa.array([x.coverage[WINDOW] for x in found], pa.float64()),
                pa.array([x.line_coverage for x in found], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *arrays],
                names=["doc_id", *names, "base_failed", "kept", "window_coverage", "line_coverage"],
            )

    return map_batches(
        id_and_text(documents, id_col, text_col),
        report,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, window_coverage double,"
        " line_coverage double",
    )


def keep_varied(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes the repetition rules, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(batch.schema.get_field_index(text_col)))
            yield batch.filter(pa.array([measure(text).kept for text in texts], pa.bool_()))

    return map_batches(documents, keep, documents.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to train on, with the measures behind it."""
    return repetition_report(read_table(spark, folder, "documents"))
