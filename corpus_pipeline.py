"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import near_duplicates, packing, quality, toxicity
from lodgeflow.llm.batches import read_table
from lodgeflow.llm.token_ids import VOCABULARY_FILE
from lodgeflow.session import new_workspace

#: Of documents that share this percentage of their shingles, the corpus keeps one.
SIMILAR_PERCENT = 80


def clean_of_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity cut-off; the lexicon is learned from the labelled rows."""
    return toxicity.drop_toxic(docs, toxicity.training_lexicon(spark, sf_dir))


def clean_of_repetition(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality.keep_varied(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, SIMILAR_PERCENT)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("toxicity", clean_of_toxicity),
    ("quality rules", clean_of_repetition),
    ("MinHash near-dedup", one_of_each_group),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
