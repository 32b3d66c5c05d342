"""Small made-up documents with the oddities that real tables have."""

from __future__ import annotations

import os

import pytest

# Invented texts: repeated rows, a NULL id, NULL, empty and blank texts, one very
# long text, ties, and columns named like those the operators add.
ODD_ROWS = [
    (1, "one two three four five six seven eight nine ten", 1.0, "x"),
    (1, "one two three four five six seven eight nine ten", 1.0, "x"),
    (2, "One two  three\tfour five six seven eight nine ten", 2.0, None),
    (3, None, None, "x"),
    (4, "", 0.0, "x"),
    (5, " \n\t ", 0.0, "x"),
    (None, "one two three four five six seven eight nine ten", 0.0, "x"),
    (6, "né " * 9000, 0.0, "x"),
    (7, "déjà vu ▁ <s> 🙂\nfoo  bar\n", 0.0, "x"),
    (8, "word", 0.0, "x"),
]
SCHEMA = "doc_id long, text string, score double, band string"


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
