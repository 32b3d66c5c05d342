"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

Word counts over all training texts give the vocabulary, the output classes and
the shares of rare words. The network learns from every window of every
training text, on many tasks at once, with the parameters averaged after each round.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import recurrent
from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8, words_of
from lodgeflow.session import new_workspace

#: The token that ends every text; no word can hold a line feed.
END = b"\n"
#: Words with a softmax output, and the number of classes they fall into.
SOFTMAX_WORDS, SOFTMAX_CLASSES = 4096, 64
#: Classes of all other words, by their last two bytes.
SPELLING_CLASSES = 64
#: At most this many frequent words have their counts in every task. Those of
#: rarer ones are joined.
KNOWN_WORDS = 200_000
WINDOW = 64
ROUNDS = 3
#: Windows per trainer and round; more data means more trainers. Each sends all
#: its parameters to be averaged, which should stay small next to its windows.
TRAINER_WINDOWS = 32768
MINIBATCH = 64
#: Parameters are averaged in parts of this many, each by a task of its own.
AVERAGED_TOGETHER = 8192
#: Tokens scored together; they fill the lanes evenly.
SCORED_TOGETHER = 3_000_000


def tokens_of(text: bytes) -> list[bytes]:
    return [*words_of(text.lower()), END]


def spelling_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % SPELLING_CLASSES


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, times)`` over all texts, summed within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                names=["word", "times"],
            )
            held.clear()
            return found

        for batch in batches:
            for text in utf8(batch.column("text")):
                held.update(tokens_of(text))
            if len(held) > 600_000:
                yield rows()
        yield rows()

    partial = map_batches(documents.select("text"), count, "word binary, times long")
    return partial.groupBy("word").agg(F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """The most frequent words with their counts, softmax words first, and class totals."""

    words: list[bytes]
    times: np.ndarray
    layout: recurrent.Layout
    #: Per spelling class: sum of (count + 1) over its training words, and 1 for unseen ones.
    spelling_totals: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        # Words by steps of their count; whole steps are taken from the top while
        # they fit, so that only the words taken travel to the driver.
        step = F.floor(16 * F.log2("times"))
        taken, lowest = 0, None
        for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
            taken += row["count"]
            if taken > KNOWN_WORDS:
                break
            lowest = row["step"]
        top = [] if lowest is None else counts.where(step >= lowest).collect()
        top.sort(key=lambda r: (-r["times"], bytes(r["word"])))
        words, times = [bytes(r["word"]) for r in top], np.array([r["times"] for r in top], np.int64)
        softmax = min(SOFTMAX_WORDS, len(words))
        # Classes of about equal mass: few frequent words or many rarer ones.
        mass = np.cumsum(times[:softmax])
        at = (mass * SOFTMAX_CLASSES - 1) // max(1, int(mass[-1]) if softmax else 1)
        first = np.append(np.flatnonzero(np.diff(at, prepend=-1)), softmax)
        by_class = counts.groupBy(
            (F.crc32(F.expr("substring(word, -2, 2)")) % SPELLING_CLASSES).alias("class")
        ).agg(F.sum("times").alias("times"), F.count("*").alias("words"))
        totals = np.ones(SPELLING_CLASSES)
        tokens = distinct = 0
        for row in by_class.collect():
            totals[row["class"]] += row["times"] + row["words"]
            tokens, distinct = tokens + row["times"], distinct + row["words"]
        for word, n in zip(words[:softmax], times[:softmax].tolist()):
            totals[spelling_class(word)] -= n + 1
        return cls(words, times, recurrent.Layout(first), totals, tokens, distinct)

    @property
    def unit_counts(self) -> np.ndarray:
        """Counts of what the network sees: softmax words, then spelling classes."""
        return np.concatenate([self.times[: self.layout.words], self.spelling_totals])


class Coder(dict):
    """Word -> number: known words by rank, then one number per spelling class."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(zip(vocabulary.words, range(len(vocabulary.words))))
        self.known = len(vocabulary.words)
        softmax = vocabulary.layout.words
        classes = [spelling_class(w) for w in vocabulary.words[softmax:]]
        #: Number -> network unit.
        self.units = np.concatenate(
            [np.arange(softmax), softmax + np.array(classes, int), softmax + np.arange(SPELLING_CLASSES)]
        ).astype(np.int32)

    def __missing__(self, word: bytes) -> int:
        return self.known + spelling_class(word)

    def numbers(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))


def training_windows(documents: DataFrame, vocabulary) -> DataFrame:
    """``(round, units)``: all windows of every text, dealt in turn over the rounds."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, dealt = Coder(vocabulary.value), 0
        for batch in batches:
            windows = []
            for text in utf8(batch.column("text")):
                units = coder.units[coder.numbers(tokens_of(text))]
                own = np.full((math.ceil(len(units) / WINDOW), WINDOW), -1, np.int16)
                own.ravel()[: len(units)] = units
                windows += [window.tobytes() for window in own]
            rounds = (dealt + np.arange(len(windows))) % ROUNDS
            dealt += len(windows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rounds, pa.int32()), pa.array(windows, pa.binary())], names=["round", "units"]
            )

    return map_batches(documents.select("text"), cut, "round int, units binary")


def train(windows: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Parameters after all rounds; a round's trainers start alike and are averaged by their data."""
    spark = windows.sparkSession
    parameters = recurrent.initial(vocabulary.layout, vocabulary.unit_counts)
    sizes = {r["round"]: r["count"] for r in windows.groupBy("round").count().collect()}
    for number in sorted(sizes):
        start = spark.sparkContext.broadcast(parameters)
        layout = vocabulary.layout

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            trainer, seen = recurrent.Trainer(start.value, layout), 0
            for batch in batches:
                lanes = np.frombuffer(b"".join(batch.column("units").to_pylist()), np.int16).reshape(-1, WINDOW)
                for at in range(0, len(lanes), MINIBATCH):
                    trainer.learn(lanes[at : at + MINIBATCH])
                seen += len(lanes)
            if seen:
                learned = recurrent.flatten(trainer.p)
                parts = np.split(learned, range(AVERAGED_TOGETHER, len(learned), AVERAGED_TOGETHER))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(len(parts)), pa.int32()),
                        pa.array([float(seen)] * len(parts), pa.float64()),
                        pa.array(parts, pa.list_(pa.float32())),
                    ],
                    names=["part", "weight", "learned"],
                )

        trainers = math.ceil(sizes[number] / TRAINER_WINDOWS)
        own = windows.where(F.col("round") == number).select("units").repartition(trainers)
        learned = map_batches(own, learn, "part int, weight double, learned array<float>")
        mean = Summarizer.mean(array_to_vector("learned"), F.col("weight")).alias("mean")
        parts = learned.groupBy("part").agg(mean).orderBy("part").collect()
        mean_of_all = np.concatenate([p["mean"].toArray() for p in parts]).astype(np.float32)
        parameters = recurrent.restore(mean_of_all, parameters)
    return parameters


def known_scores(documents: DataFrame, vocabulary, parameters) -> DataFrame:
    """What a task can tell of each document alone, and the rare words it has to look up.

    ``(row, doc_id, n_tokens, n_known, log_counts, model, rare_words, rare_times)``:
    ``log_counts`` sums log10(count + 1) over known words, ``model`` the
    network's log10 probability with the share of known words in their class.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        coder = Coder(own)
        log_counts = np.concatenate([np.log10(own.times + 1.0), np.zeros(SPELLING_CLASSES)])
        softmax = own.layout.words
        log_totals = np.concatenate([np.zeros(softmax), np.log10(own.spelling_totals)])
        row = TaskContext.get().partitionId() << 40
        held: list[tuple] = []

        def rows() -> pa.RecordBatch:
            nonlocal row
            network = recurrent.score_texts(parameters.value, own.layout, [h[-1] for h in held]) if held else []
            columns: list[list] = [[] for _ in range(8)]
            for (doc_id, n, known, counted, shares, rare, _), found in zip(held, network):
                values = (row, doc_id, n, known, counted, shares + found / math.log(10), list(rare), list(rare.values()))
                for column, value in zip(columns, values):
                    column.append(value)
                row += 1
            held.clear()
            types = [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = ["row", "doc_id", "n_tokens", "n_known", "log_counts", "model", "rare_words", "rare_times"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        gathered = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                tokens = tokens_of(text)
                numbers = coder.numbers(tokens)
                units = coder.units[numbers]
                rare = np.flatnonzero(numbers >= coder.known)
                outside = numbers >= softmax
                shares = float(log_counts[numbers[outside]].sum() - log_totals[units].sum())
                counted = float(log_counts[numbers].sum())
                found = Counter(map(tokens.__getitem__, rare.tolist()))
                held.append((doc_id, len(tokens), len(tokens) - len(rare), counted, shares, found, units))
                gathered += len(tokens)
            if gathered >= SCORED_TOGETHER:
                yield rows()
                gathered = 0
        yield rows()

    return map_batches(
        documents,
        score,
        "row long, doc_id long, n_tokens long, n_known long, log_counts double, model double,"
        " rare_words array<binary>, rare_times array<long>",
    )


def likelihoods(
    documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``, one row per input row.

    ``score`` is the log10 probability of the whole text under the network
    learned from ``training``, ``base_score`` that under smoothed word
    frequencies. Tokens are lower-cased words and one end. A NULL or empty
    text is its end alone. Repeated rows and NULL ids give a row each; other
    columns are ignored. Without training texts every word is unseen.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "language-model")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    training = id_and_text(training, id_col, text_col)
    counts = stored(word_counts(training), "counts")
    vocabulary = Vocabulary.of(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    parameters = train(stored(training_windows(training, shared), "windows"), vocabulary)
    scored = stored(
        known_scores(id_and_text(documents, id_col, text_col), shared, spark.sparkContext.broadcast(parameters)),
        "scored",
    )

    # Rare words meet their counts here; known ones, which could be hot keys, never do.
    rare = scored.select("row", F.explode(F.arrays_zip("rare_words", "rare_times")).alias("r")).select(
        "row", F.col("r.rare_words").alias("word"), F.col("r.rare_times").alias("seen")
    )
    looked_up = (
        rare.join(counts, "word")
        .groupBy("row")
        .agg(
            F.sum("seen").alias("rare_known"),
            F.sum(F.col("seen") * F.log10(F.col("times") + 1)).alias("rare_log_counts"),
        )
    )
    rare_log_counts = F.coalesce("rare_log_counts", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + rare_log_counts
            - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        ).alias("base_score"),
        (F.col("model") + rare_log_counts).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, to find unusual text; one fold in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, folder, "documents")
    found = likelihoods(documents, documents.where(~held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
