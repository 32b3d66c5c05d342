"""Passwords, access keys and other secrets in texts, as spans.

Three patterns find secrets by their form. Strings that only look random are
found by their entropy: a window slides over each candidate, and its character
counts change by one character in and one out per step.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
FORMS = KINDS[:3]

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")

WINDOW = 24


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet, and the bits per character from which a window looks random."""

    candidates: re.Pattern
    bits: float


# Prose and identifiers stay below these; of random keys almost every window is above.
CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])"), 2.9),
    CharacterClass(re.compile(r"[0-9A-Za-z+/_=-]{24,}"), 3.95),
)
#: A random key mixes these; long words and camel-case names lack the digits.
MIXED = (re.compile("[0-9]"), re.compile("[A-Za-z]"))

# Strings that are known to be harmless: UUIDs, file paths and slugs of plain words
# and numbers, checksums named as such, counted-up alphabets, and placeholders.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|/?([A-Z]?[a-z]+|[0-9]{1,8})([-_/=+]+([A-Z]?[a-z]+|[0-9]{1,8}))*[-_/=+]*"
    r"|(?i:.*(sha(1|256|384|512)[-=_]|abcdefgh|01234567|12345678|example|placeholder|x{8}).*)",
    re.DOTALL,
)

#: n * log2(n) for every possible count within a window.
_WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(value: str, bits: float) -> Iterator[tuple[int, int]]:
    """Longest stretches of ``value`` covered by windows with at least ``bits`` bits per character."""
    counts = Counter(value[:WINDOW])
    repeated = sum(_WEIGHT[n] for n in counts.values())
    most = WINDOW * (math.log2(WINDOW) - bits) + 1e-9
    start = end = None
    for at in range(len(value) - WINDOW + 1):
        if at:
            old, new = value[at - 1], value[at + WINDOW - 1]
            repeated += _WEIGHT[counts[old] - 1] - _WEIGHT[counts[old]]
            counts[old] -= 1
            repeated += _WEIGHT[counts[new] + 1] - _WEIGHT[counts[new]]
            counts[new] += 1
        if repeated <= most:
            if end is not None and at > end:
                yield start, end
                start = None
            start, end = at if start is None else start, at + WINDOW
    if start is not None:
        yield start, end


def formed_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of secrets recognised by their form."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX_KEY.finditer(text)]
    return found


def secrets_in(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets, in code points, by start and kind.

    A random-looking string counts unless it is allowed or touches a secret
    that was recognised by its form.
    """
    found = formed_secrets(text)
    taken = sorted(span[:2] for span in found)
    for characters in CLASSES:
        for candidate in characters.candidates.finditer(text):
            value = candidate.group()
            if ALLOWED.fullmatch(value):
                continue
            for start, end in random_spans(value, characters.bits):
                span = candidate.start() + start, candidate.start() + end
                mixed = all(kind.search(text, *span) for kind in MIXED)
                if mixed and not any(a < span[1] and span[0] < b for a, b in taken):
                    found.append((*span, "entropy"))
                    taken.append(span)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)``: the secrets of each text as an array of ``(kind, start, end)``.

    Positions count code points, the end excluded. A NULL or empty text has an
    empty array. Repeated rows and NULL ids give a row each; other columns are
    ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, end, kind in secrets_in(text.decode())]
                for text in utf8(batch.column("text"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"]
            )

    return map_batches(
        id_and_text(documents, id_col, text_col),
        find,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, to redact them before training, with counts per form and a digest to compare scans."""
    found = secret_spans(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(listed(of_kinds(*FORMS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
