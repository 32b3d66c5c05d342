"""Unigram segmentation of texts into vocabulary pieces, and back."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.batches import Remembered, id_and_text, map_batches, read_table, utf8

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"

#: Best paths never cross these borders: no piece has a space after another
#: character, or a line feed beside one.
UNIT = re.compile(rb" *[^ \n]+| +|\n")


@dataclass
class DoubleArray:
    """A trie in two arrays: byte ``b`` leads from ``s`` to ``base[s] + b + 1`` if that cell's ``check`` is ``s``.

    ``piece`` is the piece id that ends at a state, or -1. State 0 is the root.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> DoubleArray:
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for text, piece_id in pieces.items():
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = piece_id
        size = len(children) + 1024
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        free = np.ones(size, bool)
        free[:256] = False  # so that every byte value can lead to the first free cell
        piece[0] = ends[0]
        # Narrow nodes fill the gaps from the front. Wide ones start where the last
        # wide one had to search long, as the cells before that are nearly full.
        waiting, first_free, wide_from = [(0, 0)], 256, 256
        while waiting:
            node, state = waiting.pop()
            if not children[node]:
                continue
            steps = np.fromiter(children[node], np.int64) + 1
            while not free[first_free]:
                first_free += 1
            wide = len(steps) > 1
            at = (max(first_free, wide_from) if wide else first_free) - int(steps.min())
            for tried in itertools.count():
                if at + 512 > len(free):
                    grown = len(free)
                    base = np.concatenate([base, np.zeros(grown, np.int32)])
                    check = np.concatenate([check, np.full(grown, -1, np.int32)])
                    piece = np.concatenate([piece, np.full(grown, -1, np.int32)])
                    free = np.concatenate([free, np.ones(grown, bool)])
                found = np.flatnonzero(free[np.arange(at, at + 256)[:, None] + steps].all(axis=1))
                if len(found):
                    at += int(found[0])
                    break
                at += 256
            if wide and tried:
                wide_from = at
            base[state] = at
            cells = at + steps
            free[cells], check[cells] = False, state
            for cell, child in zip(cells.tolist(), children[node].values()):
                piece[cell] = ends[child]
                waiting.append((child, cell))
        return cls(base, check, piece)

    def matches(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """All pieces found at ``starts``, longest last: ``(length, starts, piece ids)`` per length."""
        state = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            inside = starts + length < ends
            starts, ends, state = starts[inside], ends[inside], state[inside]
            cell = self.base[state] + text[starts + length].astype(np.int64) + 1
            known = self.check[cell] == state
            starts, ends, state = starts[known], ends[known], cell[known]
            length += 1
            final = self.piece[state] >= 0
            if final.any():
                yield length, starts[final], self.piece[state[final]]


class UnigramModel:
    """Pieces with log scores; the best path is the one with the highest sum.

    ``scores`` are log probabilities. A character that no piece covers alone
    may be taken as unknown at ten below the lowest score and is written as
    its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], id_bytes: dict[int, bytes]):
        self.trie = DoubleArray.build({p.replace(MARKER, " ").encode(): i for p, (i, _) in pieces.items()})
        self.scores = np.zeros(1 + max(i for i, _ in pieces.values()))
        for piece_id, score in pieces.values():
            self.scores[piece_id] = score
        self.unknown = min(score for _, score in pieces.values()) - 10.0
        self.byte_ids = byte_ids
        self.id_bytes = id_bytes

    def segment(self, units: list[bytes]) -> list[list[int]]:
        """Piece ids of every unit, by one Viterbi pass over all units side by side.

        Step ``p`` settles the best path to place ``p`` of every unit at once,
        with longer last pieces winning ties.
        """
        text = np.frombuffer(b"".join(units), np.uint8)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        unit_starts = np.cumsum(sizes) - sizes
        # Every character starts a state; continuation bytes do not.
        places = np.flatnonzero((text & 0xC0) != 0x80)
        owner = np.repeat(np.arange(len(units)), sizes)
        unit_ends = (unit_starts + sizes)[owner[places]]
        # In the path arrays, unit u has a place for each byte and one for its end.
        next_place = np.concatenate([places[1:], [len(text)]])
        char_length = np.minimum(next_place, unit_ends) - places

        edges: dict[int, list] = {}
        single = np.zeros(len(text) + 1, bool)
        char_at = np.zeros(len(text) + 1, np.int64)
        char_at[places] = char_length
        for length, starts, ids in self.trie.matches(text, places, unit_ends):
            single[starts[char_at[starts] == length]] = True
            edges.setdefault(length, []).append((starts, ids))
        lonely = places[~single[places]]
        for length in np.unique(char_at[lonely]).tolist():
            starts = lonely[char_at[lonely] == length]
            edges.setdefault(length, []).append((starts, np.full(len(starts), -1, np.int32)))

        steps = []  # (place in the unit, edges) in the order the paths grow
        for length, groups in edges.items():
            starts = np.concatenate([g[0] for g in groups])
            ids = np.concatenate([g[1] for g in groups])
            reached = starts - unit_starts[owner[starts]] + length
            order = np.argsort(reached, kind="stable")
            cuts = np.flatnonzero(np.diff(reached[order])) + 1
            for part in np.split(order, cuts):
                steps.append((int(reached[part[0]]), -length, starts[part], ids[part]))
        steps.sort(key=lambda step: step[:2])

        best = np.full(len(text) + len(units), -np.inf)
        came_from = np.zeros(len(best), np.int64)
        last_piece = np.full(len(best), -1, np.int32)
        best[unit_starts + np.arange(len(units))] = 0.0
        for _, minus_length, starts, ids in steps:
            source = starts + owner[starts]
            target = source - minus_length
            score = best[source] + np.where(ids >= 0, self.scores[ids], self.unknown)
            better = score > best[target]
            target, source = target[better], source[better]
            best[target] = score[better]
            came_from[target] = source
            last_piece[target] = ids[better]

        found: list[list[int]] = [[] for _ in units]
        origin = unit_starts + np.arange(len(units))
        place, active = origin + sizes, np.arange(len(units))
        while len(active := active[place[active] > origin[active]]):
            before = came_from[place[active]]
            for unit, piece, start, end in zip(
                active.tolist(), last_piece[place[active]].tolist(), before.tolist(), place[active].tolist()
            ):
                if piece >= 0:
                    found[unit].append(piece)
                else:
                    raw = text[start - unit : end - unit].tolist()
                    found[unit].extend(self.byte_ids[b] for b in reversed(raw))
            place[active] = before
        return [ids[::-1] for ids in found]

    def encode(self, texts: list[bytes], known: Remembered) -> list[bytes]:
        """Ids of whole texts, four bytes each; ``known`` keeps the units already segmented."""
        split = [
            UNIT.findall(b" " + text.replace(MARKER.encode(), b" ")) if text else [] for text in texts
        ]
        new = list(set().union(*split) - known.keys()) if split else []
        if new:
            known.update((u, np.array(ids, "<u4").tobytes()) for u, ids in zip(new, self.segment(new)))
        ids = [b"".join(map(known.__getitem__, units)) for units in split]
        known.trim()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids: markers become spaces and the first one goes."""
        return b"".join(map(self.id_bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


def zipf_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, tuple[int, float]]:
    """Piece -> (id, log score).

    The vocabulary file ranks its pieces but has no probabilities, so a piece
    gets the share that Zipf's law gives its rank.
    """
    usable = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    usable.sort(key=lambda i: (-model.get_score(i), i))
    total = sum(1 / (rank + 2.7) for rank in range(len(usable)))
    return {
        model.id_to_piece(i): (i, -math.log((rank + 2.7) * total)) for rank, i in enumerate(usable)
    }


@cache
def unigram_model(model_path: str) -> tuple[UnigramModel, Remembered]:
    """The model of a vocabulary file and its table of segmented units, kept between tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    scores = zipf_scores(model)
    id_bytes = {i: piece.replace(MARKER, " ").encode() for piece, (i, _) in scores.items()}
    id_bytes |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
    return UnigramModel(scores, byte_ids, id_bytes), Remembered(None)


def encoded_pieces(
    documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_pieces, piece_ids, restored)``, one row per input row.

    ``restored`` says that decoding the ids gives the text back (a marker
    character in a text comes back as a space). A NULL or empty text has no
    ids. Repeated rows and NULL ids give a row each; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = unigram_model(model_path)
        for batch in batches:
            texts = utf8(batch.column("text"))
            ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in model.encode(texts, known)]
            restored = [
                model.decode(x.tolist()) == text.decode().replace(MARKER, " ") for x, text in zip(ids, texts)
            ]
            offsets = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array(restored, pa.bool_()),
                ],
                names=["doc_id", "n_pieces", "piece_ids", "restored"],
            )

    return map_batches(
        id_and_text(documents, id_col, text_col),
        encode,
        "doc_id long, n_pieces long, piece_ids array<int>, restored boolean",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, checked by decoding them again."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encoded_pieces(read_table(spark, folder, "documents"), model_path)
