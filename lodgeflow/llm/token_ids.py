"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

from tokenizers import Tokenizer

from lodgeflow.llm.batches import Remembered, words_of

VOCABULARY_FILE = "word_bpe_49k.json"
#: Id that closes every document.
END_ID = 0
#: Words a task remembers, about 200 bytes each. Encoding a new word costs a
#: hundred times as much as looking one up.
REMEMBERED_WORDS = 1_200_000
#: Words that can be cut here as the vocabulary cuts them: printable ASCII and
#: Latin-1 letters, which its normalization only lower-cases.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: The vocabulary's pieces of a lower-cased plain word: endings, letters, single digits, and all else.
PIECE = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Begins a special token, which the vocabulary looks for before it cuts a text.
SPECIAL = "<|"
#: The vocabulary spells bytes as characters: those that do not print come in order from 256 on.
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


@lru_cache(maxsize=1)
def word_encoder(vocabulary_path: str, id_bytes: int = 4) -> Remembered:
    """Word -> its token ids as little-endian unsigned integers of ``id_bytes`` bytes; an id too large for them fails.

    This vocabulary drops white space and never joins characters across it, so
    a text's ids are those of its words in order. Likewise a word's ids are those
    of its pieces, of which fewer are distinct than of words. Each distinct
    word and piece is encoded once; the tables outlive a task when Spark uses a
    Python worker again.
    """
    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def packed(ids: Iterable[int]) -> bytes:
        return b"".join(i.to_bytes(id_bytes, "little") for i in ids)

    def encode_piece(piece: str) -> bytes:
        named = piece.encode().decode("latin-1").translate(BYTE_NAMES)
        return packed(token.id for token in model.tokenize(named))

    pieces = Remembered(encode_piece)

    def encode_word(word: bytes) -> bytes:
        text = word.decode()
        if SPECIAL in text or not PLAIN_WORD.fullmatch(text):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        pieces.trim()
        return b"".join(map(pieces.__getitem__, PIECE.findall(text.lower())))

    return Remembered(encode_word, REMEMBERED_WORDS)


def encode_document(text: bytes, encoder: Remembered, id_bytes: int = 4) -> bytes:
    """All ids of a text and the closing id, ``id_bytes`` bytes each, as ``encoder`` gives them."""
    ids = b"".join(map(encoder.__getitem__, words_of(text)))
    encoder.trim()
    return ids + END_ID.to_bytes(id_bytes, "little")
