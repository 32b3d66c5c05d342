"""Exact token counts of whole texts without building their token ids."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.batches import Remembered, id_and_text, map_batches, read_table, utf8

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

#: A pre-token is a run of spaces with the word after it, or one line feed.
#: No piece of the vocabulary has a space after another character or a line
#: feed beside one, so no merge crosses these borders.
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")


@cache
def piece_counter(model_path: str) -> Remembered:
    """Pre-token -> number of pieces, each distinct pre-token encoded once.

    The library puts a space before every text. A line feed in front takes
    that space, so the two leading pieces are always the same and drop out.
    The table outlives a task when Spark uses a Python worker again.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return Remembered(lambda pre_token: len(model.encode("\n" + pre_token)) - 2)


def count_tokens(text: str, pieces: Remembered) -> int:
    """Tokens of one text: its pre-token frequencies joined to their piece counts."""
    if not text:
        return 0
    frequencies = Counter(PRE_TOKEN.findall(" " + text.replace("▁", " ")))
    return sum(pieces[pre_token] * times for pre_token, times in frequencies.items())


def token_counts(
    documents: DataFrame,
    model_path: str,
    context_tokens: int = CONTEXT_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row per input row.

    Counts equal those of the sentencepiece library on the whole text, with no
    begin, end or added special tokens. A NULL text counts as empty (0 bytes,
    0 tokens). Repeated rows and NULL ids give a row each; other columns are
    ignored. Each task keeps one table of piece counts and looks the frequencies
    of its documents up in it, so nothing is shuffled and no ids are built.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counter(model_path)
        for batch in batches:
            texts = utf8(batch.column("text"))
            tokens = []
            for text in texts:
                tokens.append(count_tokens(text.decode(), pieces))
                pieces.trim()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > context_tokens for n in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return map_batches(
        id_and_text(documents, id_col, text_col),
        count,
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, to budget training runs and find texts over the context."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return token_counts(read_table(spark, folder, "documents"), model_path)
