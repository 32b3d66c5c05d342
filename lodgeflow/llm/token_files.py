"""Packed token matrices: fixed-length rows of ids with segment borders and positions."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8
from lodgeflow.llm.token_ids import VOCABULARY_FILE, encode_document, word_encoder

SEQUENCE_TOKENS = 2048
#: Tokens one task gathers before it packs them; more give fuller rows.
BUFFER_TOKENS = 8_000_000
#: Ids and positions are unsigned 16-bit integers; unused places hold 0.
ID_BYTES = 2
PADDING = b"\0"
ROW_TYPES = {
    "sequence_id": pa.int64(),
    "input_ids": pa.binary(),
    "position_ids": pa.binary(),
    "segment_ends": pa.list_(pa.int32()),
    "doc_ids": pa.list_(pa.int64()),
    "starts": pa.list_(pa.int64()),
}


class CapacityTree:
    """Open rows by free capacity; finds the tightest row for a length in logarithmic time.

    A leaf holds the rows with that many free places, and an inner node counts
    the rows below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.rows = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.rows[node] += change
            node >>= 1

    def put(self, row: int, free: int) -> None:
        self.open[free].append(row)
        self._add(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open row with the least free capacity of at least ``length``, and that capacity."""
        node = self.leaves + length
        while not self.rows[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.rows[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.open[free].pop(), free


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; each length is at most ``capacity``."""
    tree, rows = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, free = tree.take(lengths[item]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.put(row, free - lengths[item])
    return rows


def packed_token_rows(
    documents: DataFrame,
    vocabulary_path: str,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per training sequence, ready to be written for a loader.

    ``input_ids`` and ``position_ids`` are little-endian unsigned 16-bit arrays
    of ``capacity`` entries, so the rows of a file stack into a matrix.
    ``segment_ends`` holds the cumulative segment lengths from 0; positions
    start again at 0 with every segment. ``doc_ids`` and ``starts`` say which
    document each segment comes from and where in its ids it begins: a
    document longer than a sequence is split, and its segments joined by
    ``starts`` give all its ids back. A NULL or empty text is the closing id
    alone. Repeated rows and NULL ids are packed like any other.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_path, ID_BYTES)
        written = TaskContext.get().partitionId() << 40
        row_bytes = capacity * ID_BYTES
        counting = np.arange(capacity, dtype="<u2").tobytes()
        held: list[tuple[int | None, int, bytes]] = []
        gathered = 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal written
            plan = best_fit_decreasing([len(ids) // ID_BYTES for *_, ids in held], capacity)
            for first in range(0, len(plan), 1000):
                columns: list[list] = [[] for _ in ROW_TYPES]
                for row in plan[first : first + 1000]:
                    doc_ids, starts, segments = zip(*[held[i] for i in row])
                    values = (
                        written,
                        b"".join(segments).ljust(row_bytes, PADDING),
                        b"".join([counting[: len(ids)] for ids in segments]).ljust(row_bytes, PADDING),
                        list(accumulate([len(ids) // ID_BYTES for ids in segments], initial=0)),
                        doc_ids,
                        starts,
                    )
                    for column, value in zip(columns, values):
                        column.append(value)
                    written += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, ROW_TYPES.values())], names=list(ROW_TYPES)
                )
            held.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids = encode_document(text, encoder, ID_BYTES)
                for start in range(0, len(ids), row_bytes):
                    held.append((doc_id, start // ID_BYTES, ids[start : start + row_bytes]))
                gathered += len(ids) // ID_BYTES
            if gathered >= BUFFER_TOKENS:
                yield from rows()
                gathered = 0
        yield from rows()

    return map_batches(
        id_and_text(documents, id_col, text_col),
        pack,
        "sequence_id long, input_ids binary, position_ids binary, segment_ends array<int>,"
        " doc_ids array<long>, starts array<long>",
    )


def training_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as packed token matrices for a training loader."""
    return packed_token_rows(
        read_table(spark, folder, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )
