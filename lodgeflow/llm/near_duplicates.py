"""Groups of documents whose word shingles overlap almost completely.

Texts with equal shingle sets are one text from the start. MinHash bands
propose pairs of different texts, odd sketches estimate how similar each pair
is, and the full shingle sets confirm it. Groups come from connected
components, so a large group needs links to a few texts, not all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.batches import Remembered, id_and_text, map_batches, read_table, utf8, words_of
from lodgeflow.operators.components import connected_components
from lodgeflow.session import new_workspace

SHINGLE_WORDS = 5
#: Two texts are linked when they share this percentage of their shingles.
SIMILAR_PERCENT = 85

#: MinHash values per band, and the share of pairs at the threshold that may
#: meet in no band. A lower threshold needs more bands for that.
BAND_ROWS, UNMET = 8, 1 / 25_000
#: Samples, and bits, of an odd sketch.
SKETCH_BITS = 2048
SKETCH_WORDS = SKETCH_BITS // 64
#: Standard errors by which an estimate may fall short and still be checked.
TOLERANCE = 3.5
#: Samples by which it may fall short besides; in small sets a few collisions outweigh the standard error.
SLACK = 3

#: Sets of up to this many shingles travel with their sketch, as 32-bit hashes. A sketch says too little
#: about so few samples; their overlap is counted instead.
SMALL_SET = 256

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def bands_for(percent: int) -> int:
    """Bands that pairs of this similarity need to meet in one of them."""
    apart = 1 - (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(UNMET) / math.log(apart)) if apart else 1


@cache
def hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks and odd multipliers, one of each per MinHash value."""
    draw = np.random.default_rng(20)
    multipliers = draw.integers(0, 2**32, bands * BAND_ROWS, np.uint32) | np.uint32(1)
    return draw.integers(0, 2**32, bands * BAND_ROWS, np.uint32), multipliers


@cache
def word_hashes() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    words = words_of(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    table = word_hashes()
    hashes = np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
    table.trim()
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    with np.errstate(over="ignore"):
        for step in range(width):
            mixed = (mixed ^ hashes[step : len(hashes) - width + 1 + step]) * _MIX
            mixed ^= mixed >> _HALF
        mixed *= _MIX
        mixed ^= mixed >> _HALF
    return np.unique(mixed)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    halves = (shingles >> _HALF).astype(np.uint32)
    masks, multipliers = hash_functions(bands)
    lowest = np.full(len(masks), 2**32 - 1, np.uint32)
    for at in range(0, len(halves), 512):
        np.minimum(
            lowest, ((halves[at : at + 512, None] ^ masks) * multipliers).min(axis=0), out=lowest
        )
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for row in lowest.reshape(bands, BAND_ROWS).T.astype(np.uint64):
            keys = (keys ^ row) * _MIX
            keys ^= keys >> _HALF
    return keys.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of MinHash samples and their parity bitmap.

    The lowest hash in each of :data:`SKETCH_BITS` ranges is a sample; each
    sample flips one bit. Equal samples of two texts cancel out when their
    bitmaps are combined by exclusive or, so the bits left count the samples
    that differ.
    """
    shift = np.uint64(64 - int(math.log2(SKETCH_BITS)))
    ranges = shingles >> shift
    samples = shingles[np.concatenate([[True], ranges[1:] != ranges[:-1]])]
    with np.errstate(over="ignore"):
        places = (samples * _MIX) >> shift
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(samples), np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(documents: DataFrame, bands: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, samples, sketch, bands, small_set)`` per document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch.column("text")):
                shingles = shingle_set(text)
                if len(shingles):
                    key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    small = (shingles >> _HALF).astype(np.uint32).view(np.int32) if len(shingles) <= SMALL_SET else None
                    rows.append((len(shingles), key, *odd_sketch(shingles), band_keys(shingles, bands), small))
                else:
                    rows.append((0, None, 0, None, None, None))
            columns = list(zip(*rows)) or [()] * 6
            longs = pa.list_(pa.int64())
            types = [pa.int64(), pa.binary(), pa.int32(), longs, longs, pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_shingles", "set_key", "samples", "sketch", "bands", "small_set"],
            )

    return map_batches(
        documents,
        sign,
        "doc_id long, n_shingles long, set_key binary, samples int, sketch array<long>, bands array<long>,"
        " small_set array<int>",
    )


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the odd sketches of two aliased rows leave room for the asked similarity.

    For texts just at the threshold, the set sizes tell how many samples the
    union has and how many of them should be equal. A pair passes unless its
    estimate falls short of that by more than :data:`TOLERANCE` standard errors
    and :data:`SLACK` samples.
    """
    similar, bits = percent / 100, float(SKETCH_BITS)
    left, right = (lambda c, x=x: F.col(f"{x}.{c}") for x in (a, b))
    odd = sum((F.bit_count(left(f"s{i}").bitwiseXOR(right(f"s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    differing = -bits / 2 * F.log(F.greatest(1 - 2 * odd / bits, F.lit(1e-3)))
    equal = (left("samples") + right("samples") - differing) / 2
    union = (left("n_shingles") + right("n_shingles")) / (1 + similar)
    union_samples = bits * (1 - F.exp(-union / bits))
    expected = 2 * (1 - similar) * union_samples
    sampling = union_samples * similar * (1 - similar) * F.greatest(1 - union_samples / union, F.lit(0))
    # How many ranges the union fills varies too, and the equal samples with it.
    empty = F.exp(-union / bits)
    filling = similar**2 * bits * empty * (1 - (1 + union / bits) * empty)
    folding = (bits / 4 * (F.exp(4 * expected / bits) - 1) - expected) / 4
    near_in_size = (100 * left("n_shingles") >= percent * right("n_shingles")) & (
        100 * right("n_shingles") >= percent * left("n_shingles")
    )
    return near_in_size & (
        equal >= similar * union_samples - TOLERANCE * F.sqrt(sampling + filling + folding) - SLACK
    )


def sets_overlap(a: str, b: str, percent: int) -> Column:
    """Whether two small sets share enough; true if either is large. One shared hash may hide behind another."""
    shared = F.array_size(F.array_intersect(f"{a}.small_set", f"{b}.small_set")) + 1
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return F.coalesce((100 + percent) * shared >= percent * total, F.lit(True))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(256)(shingle_set)
        for batch in batches:
            linked = []
            for one, other in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b"))):
                x, y = shingles(one), shingles(other)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return map_batches(with_texts.select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def duplicate_groups(
    documents: DataFrame, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per input row.

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` shared shingles, and ``kept`` marks the document that has it.
    NULL, empty and blank texts have no shingles and stand alone. A row with a
    NULL id stands alone too: its ``component_id`` is NULL and it is kept.
    Rows that share an id count as one document in one group. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    documents = id_and_text(documents, id_col, text_col)
    signed = stored(signatures(documents, bands_for(percent)), "signatures")
    filled = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")

    # One text per distinct shingle set, named by its smallest document.
    # It is read back from storage below, so that Spark can split the joins of a
    # set that very many documents share.
    named = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("text_id")), "named")
    distinct = (
        filled.withColumnRenamed("doc_id", "text_id")
        .join(named.select("text_id").distinct(), "text_id", "left_semi")
        .dropDuplicates(["text_id", "set_key"])
    )

    # Bands that two or more texts share, and in each the text with most company.
    members = distinct.select("text_id", F.posexplode("bands").alias("band_number", "band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "band"), "shared")
    company = shared.groupBy("text_id").agg(F.sum("size").alias("company"))
    hubs = (
        shared.join(company, "text_id")
        .groupBy("band")
        .agg(F.max(F.struct("company", (-F.col("text_id")).alias("minus_id"))).alias("hub"))
    )
    sketches = stored(
        distinct.join(company, "text_id").select(
            "text_id", "n_shingles", "samples", "bands", "small_set", *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS))
        ),
        "sketches",
    )
    texts = stored(
        documents.join(company, documents["doc_id"] == company["text_id"]).select("text_id", "text").dropDuplicates(["text_id"]),
        "texts",
    )

    # First every text against the hubs of its bands, those with most company first, until it has a
    # link: this joins the bulk of a group with little more than one link a text.
    hubs_of = stored(
        shared.join(hubs, "band")
        .select(F.col("text_id").alias("a"), (-F.col("hub.minus_id")).alias("b"), "hub.company")
        .where("a != b")
        .groupBy("a")
        .agg(F.transform(F.sort_array(F.collect_set(F.struct("company", "b")), asc=False), lambda h: h["b"]).alias("hubs")),
        "hubs",
    )

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        near = (
            pairs.join(sketches.alias("x"), F.col("a") == F.col("x.text_id"))
            .join(sketches.alias("y"), (F.col("b") == F.col("y.text_id")) & may_be_similar("x", "y", percent) & sets_overlap("x", "y", percent))
            .select("a", "b")
        )
        return stored(confirmed(near, texts, percent), name)

    links, tried = None, 0
    while tried < bands_for(percent):
        left = hubs_of if links is None else hubs_of.join(links.select("a"), "a", "left_anti")
        pairs = left.select("a", F.explode(F.slice("hubs", tried + 1, tried + 1)).alias("b"))
        found = linked(pairs, f"hub-links-{tried}")
        links, tried = found if links is None else links.unionByName(found), 2 * tried + 1

    # Then texts with a link against those of their hubs that are still in another group.
    groups = stored(connected_components(links, "a", "b"), "hub-groups")
    group_of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
    apart_from_hub = (
        hubs_of.join(links.select("a"), "a", "left_semi")
        .select("a", F.explode("hubs").alias("b"))
        .join(group_of("a"), "a", "left")
        .join(group_of("b"), "b", "left")
        .where("coalesce(group_a, a) != coalesce(group_b, b)")
    )
    links = links.unionByName(linked(apart_from_hub.select("a", "b"), "further-hub-links"))

    # Then the texts of a band that are still in different groups, against each other.
    groups = connected_components(links, "a", "b")
    grouped = (
        shared.select("band", "band_number", "text_id")
        .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("component", F.coalesce("component", "text_id"))
    )
    open_bands = grouped.groupBy("band").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l != h")
    apart = stored(grouped.join(open_bands.select("band"), "band").join(sketches, "text_id"), "apart")
    # A pair that shares several bands comes out of the first one only.
    earlier_x, earlier_y = (F.slice(f"{side}.bands", F.lit(1), F.col("x.band_number")) for side in ("x", "y"))
    near = (
        apart.alias("x")
        .join(
            apart.alias("y"),
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.text_id") < F.col("y.text_id"))
            & (F.col("x.component") != F.col("y.component"))
            & may_be_similar("x", "y", percent)
            & ~F.arrays_overlap(earlier_x, earlier_y)
            & sets_overlap("x", "y", percent),
        )
        .select(F.col("x.text_id").alias("a"), F.col("y.text_id").alias("b"))
    )
    more = stored(confirmed(near, texts, percent), "further-links")
    # A document whose id stands for several texts links them all.
    same_text = filled.join(named, "set_key").where("doc_id != text_id").select(F.col("doc_id").alias("a"), F.col("text_id").alias("b"))
    components = connected_components(links.unionByName(more).unionByName(same_text), "a", "b")

    return (
        signed.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(
    documents: DataFrame, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group, with all its columns."""
    dropped = duplicate_groups(documents, percent, id_col, text_col).where("NOT kept")
    return documents.join(dropped.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group to keep."""
    return duplicate_groups(read_table(spark, folder, "documents"))
