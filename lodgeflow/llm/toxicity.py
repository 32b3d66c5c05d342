"""Toxicity scores from a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.batches import Remembered, id_and_text, map_batches, read_table, utf8
from lodgeflow.session import new_workspace

#: The lexicon is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 4000
#: Word beginnings of these lengths, and whole words, may become entries.
STEM_LENGTHS = range(3, 9)
MIN_TOXIC_DOCUMENTS = 4
MIN_WEIGHT = math.log(12)
CUTOFF = 0.3

# Letters of other scripts, digits and signs that stand in for a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


def fold_character(code: int) -> str:
    """One character without case, width or disguise; a space if it is no letter."""
    plain = unicodedata.normalize("NFKC", chr(code)).lower()
    return "".join(
        LOOK_ALIKES.get(c, c if unicodedata.category(c)[0] in "LM" else " ") for c in plain
    )


FOLDED = Remembered(fold_character)


def fold(text: str) -> str:
    """The text's folded words, with one space before, between and after them."""
    return f" {' '.join(text.translate(FOLDED).split())} "


def stems(folded: str) -> set[str]:
    """Candidate entries of a text: each word's beginnings and the word, after a space."""
    words = set(folded.split())
    found = {f" {word[:n]}" for word in words for n in STEM_LENGTHS if len(word) >= n}
    found.update(f" {word} " for word in words)
    return found


def phrases_around(folded: str, entries: frozenset[str]) -> set[str]:
    """Sequences of two and three words that hold a word with an entry."""
    words, found = folded.split(), set()
    for i, word in enumerate(words):
        if f" {word} " in entries or any(f" {word[:n]}" in entries for n in STEM_LENGTHS):
            before = max(0, i - 1)
            for first, last in ((before, i + 1), (i, i + 2), (before, i + 2)):
                if len(words[first:last]) > 1:
                    found.add(f" {' '.join(words[first:last])} ")
    return found


@dataclass
class Lexicon:
    """Entry -> weight; 0 marks an exception: a harmless word that begins like an entry, or a phrase that holds one."""

    weights: dict[str, float]
    halfway: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            words = [at for at in range(len(entry) - 1) if entry[at] == " "]
            found.add_word(entry, (len(entry), weight, words))
        if self.weights:
            found.make_automaton()
        return found

    def score(self, density: float) -> float:
        """0 without a match, :data:`CUTOFF` at the fitted density, towards 1 beyond it."""
        return density / (density + self.halfway * (1 - CUTOFF) / CUTOFF)


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all matched words over the logarithm of the text's length.

    The longest entry at a word decides, so an exception overrides the shorter
    entry it begins with. An exception of several words excuses all of them.
    """
    if not len(automaton):
        return 0.0
    matched: dict[int, float] = {}
    excused: set[int] = set()
    for end, (length, weight, words) in automaton.iter(folded):
        start = end - length + 1
        if len(words) > 1:
            excused.update(start + at for at in words)
        else:
            matched[start] = weight if not weight else max(weight, matched.get(start, weight))
    return sum(w for at, w in matched.items() if at not in excused) / math.log2(4 + folded.count(" "))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``(doc_id, text, toxic)`` of a fixed pseudo-random choice of labelled documents."""
    chosen = None
    for toxic in (0, 1):
        part = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    return documents.join(F.broadcast(chosen.distinct()), "doc_id")


def stem_counts(sample: DataFrame, candidates: Callable[[str], set[str]] = stems) -> DataFrame:
    """``(stem, toxic_documents, clean_documents)`` of the candidates in a labelled sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for toxic, text in zip(batch.column("toxic").to_pylist(), utf8(batch.column("text"))):
                seen[toxic].update(candidates(fold(text.decode())))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string())]
                + [pa.array([seen[k][n] for n in names], pa.int64()) for k in (1, 0)],
                names=["stem", "toxic_documents", "clean_documents"],
            )

    counted = map_batches(sample, count, "stem string, toxic_documents long, clean_documents long")
    return counted.groupBy("stem").agg(
        F.sum("toxic_documents").alias("toxic_documents"),
        F.sum("clean_documents").alias("clean_documents"),
    )


def choose_entries(rows: list[tuple[str, float]]) -> dict[str, float]:
    """Drop an entry that begins with another one of about the same weight."""
    entries: dict[str, float] = {}
    for stem, weight in sorted(rows, key=lambda r: (len(r[0]), r[0])):
        shorter = max((entries.get(stem[:n], 0.0) for n in range(1, len(stem))), default=0.0)
        if weight > shorter + 0.7:
            entries[stem] = weight
    return entries


def best_cut(densities: np.ndarray, toxic: np.ndarray) -> float:
    """The density from which calling a text toxic gives the best F1 on the sample."""
    order = np.argsort(-densities, kind="stable")
    ranked, hits = densities[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, toxic.sum()))
    last = np.concatenate([ranked[1:] != ranked[:-1], [True]]) & (ranked > 0)
    if not last.any():
        return 1.0
    at = int(np.argmax(np.where(last, f1, -1)))
    below = ranked[at + 1] if at + 1 < len(ranked) else 0.0
    return float(ranked[at] + below) / 2


def fit_lexicon(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Learn entries, exceptions and the length-normalised cut-off from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL are left
    out. An entry's weight is the log ratio of its share of toxic documents to
    its share of clean ones. An exception extends an entry, or is a phrase of two or
    three words around one, but occurs mainly in clean documents. Without toxic examples the lexicon is empty and every
    score is 0.
    """
    spark = documents.sparkSession
    path = new_workspace(spark, "toxicity")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labelled_sample(id_and_text(documents), labels.dropna(), per_class).write.parquet(f"{path}/sample")
    sample = spark.read.parquet(f"{path}/sample").repartition(spark.sparkContext.defaultParallelism)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    stem_counts(sample).write.parquet(f"{path}/stems")
    weight = F.log((F.col("toxic_documents") + 0.5) / (sizes.get(1, 0) + 1)) - F.log(
        (F.col("clean_documents") + 0.5) / (sizes.get(0, 0) + 1)
    )
    weighted = spark.read.parquet(f"{path}/stems").withColumn("weight", weight)
    mostly_clean = (F.col("clean_documents") >= 2) & (F.col("weight") < 0)
    # The labelled sample bounds how many entries and exceptions there can be.
    strong = weighted.where((F.col("toxic_documents") >= MIN_TOXIC_DOCUMENTS) & (F.col("weight") >= MIN_WEIGHT))
    entries = choose_entries([(r["stem"], r["weight"]) for r in strong.select("stem", "weight").collect()])
    if entries:
        known = spark.createDataFrame([(e,) for e in entries], "entry string")
        harmless = (
            weighted.where(mostly_clean)
            .withColumn("entry", F.explode(F.transform(F.sequence(F.lit(4), F.length("stem")), lambda n: F.substring("stem", F.lit(1), n))))
            .join(F.broadcast(known), "entry")
            .select("stem")
            .distinct()
        )
        names = frozenset(entries)
        phrases = stem_counts(sample, lambda folded: phrases_around(folded, names)).withColumn("weight", weight)
        harmless = harmless.unionByName(phrases.where(mostly_clean).select("stem"))
        entries |= {r["stem"]: 0.0 for r in harmless.collect()}
    lexicon = Lexicon(entries)
    measured = with_density(sample, lexicon, "toxic int").select("toxic", "density").toPandas()
    lexicon.halfway = best_cut(measured["density"].to_numpy(float), measured["toxic"].to_numpy(int))
    return lexicon


def with_density(frame: DataFrame, lexicon: Lexicon, kept: str) -> DataFrame:
    """The column declared in ``kept`` and each text's ``density``."""
    name = kept.split()[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(fold(t.decode()), automaton) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name), pa.array(found, pa.float64())], names=[name, "density"]
            )

    return map_batches(frame.select(name, "text"), measure, f"{kept}, density double")


def toxicity_scores(
    documents: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, score, predicted)``, one row per input row.

    NULL and empty texts score 0. Repeated rows and NULL ids give a row each;
    other columns are ignored.
    """
    scale = lexicon.halfway * (1 - CUTOFF) / CUTOFF
    measured = with_density(id_and_text(documents, id_col, text_col), lexicon, "doc_id long")
    return measured.select("doc_id", (F.col("density") / (F.col("density") + scale)).alias("score")).select(
        "doc_id", "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below the cut-off, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            texts = utf8(batch.column(batch.schema.get_field_index(text_col)))
            clean = [lexicon.score(density(fold(t.decode()), automaton)) < CUTOFF for t in texts]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return map_batches(documents, keep, documents.schema)


def fold_number(id_col: str = "doc_id"):
    """The fold of a document, from its id alone; fold 2 is held out of training."""
    return F.crc32(F.col(id_col).cast("string")) % 4


def training_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(fold_number() != 2)
    return fit_lexicon(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, to filter a corpus and to judge the filter on held-out rows."""
    lexicon = training_lexicon(spark, folder)
    return toxicity_scores(read_table(spark, folder, "documents"), lexicon).select(
        "doc_id", (fold_number() == 2).alias("held_out"), "score", "predicted"
    )
