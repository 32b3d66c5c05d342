"""Token counts, packed sequences and matrices, and unigram pieces."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lodgeflow.llm import packing, pieces, token_counts, token_files, token_ids

from .conftest import ODD_ROWS


@cache
def library(vocabularies: str) -> Tokenizer:
    return Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json")


def library_ids(vocabularies: str, text: str | None) -> list[int]:
    tokenizer = library(vocabularies)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_counts_equal_the_library(odd, nothing, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.token_counts(odd, path, context_tokens=1000).collect()
    expected = Counter(
        (i, len((t or "").encode()), n := len(model.encode(t or "")), n > 1000) for i, t, *_ in ODD_ROWS
    )
    assert Counter(map(tuple, found)) == expected
    assert token_counts.token_counts(nothing, path).count() == 0


def test_patterns_use_every_piece_once_and_few_sequences():
    random_lengths = random.Random(3)
    for draw in (lambda r: r.randint(1, 50), lambda r: r.randint(30, 64), lambda r: 40, lambda r: 64):
        counts = Counter(draw(random_lengths) for _ in range(2000))
        used: Counter = Counter()
        patterns = packing.plan_patterns(counts, 64)
        for pattern in patterns:
            assert sum(pattern.lengths) <= 64
            for length in pattern.lengths:
                used[length] += pattern.times
        assert used == counts
        least = max(-(-sum(n * c for n, c in counts.items()) // 64), sum(c for n, c in counts.items() if n > 32))
        assert sum(p.times for p in patterns) <= 1.02 * least + 1
    assert packing.plan_patterns({}, 64) == []


def test_plain_words_are_encoded_piece_by_piece_as_the_library_does(vocabularies, monkeypatch):
    path = f"{vocabularies}/word_bpe_49k.json"
    letters = random.Random(5)
    # Made-up words: endings, digits, Latin-1 letters and signs, special tokens, other alphabets.
    parts = ["'s", "'LL", "!", "'", "7", "42", "Straße", "É", "ÿ", "×", "a", "The", "<|", "<|endoftext|>", "e\u0301", "\u00ad", "ΣΑΣ", "½"]
    words = {"".join(letters.choices(parts, k=letters.randint(1, 5))) for _ in range(3000)}
    whole_words = []

    class Library:
        def __init__(self, tokenizer):
            self.tokenizer, self.model = tokenizer, tokenizer.model
            self.no_truncation, self.no_padding = tokenizer.no_truncation, tokenizer.no_padding

        def encode(self, text, **options):
            whole_words.append(text)
            return self.tokenizer.encode(text, **options)

        @classmethod
        def from_file(cls, path):
            return cls(Tokenizer.from_file(path))

    monkeypatch.setattr(token_ids, "Tokenizer", Library)
    encoder = token_ids.word_encoder.__wrapped__(path)
    for word in words:
        assert np.frombuffer(encoder[word.encode()], "<u4").tolist() == library_ids(vocabularies, word)[:-1], word
    assert not [w for w in whole_words if w.isascii() and "<|" not in w], "a plain word took the slow way"


def test_packing_places_all_ids_without_gaps(odd, nothing, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    found = packing.pack_documents(odd, path, capacity=32).collect()
    expected: Counter = Counter()
    for doc_id, text, *_ in ODD_ROWS:
        ids = library_ids(vocabularies, text)
        for piece, at in enumerate(range(0, len(ids), 32)):
            part = np.array(ids[at : at + 32], "<u4")
            expected[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    places = defaultdict(list)
    for row in found:
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 32
    assert packing.pack_documents(nothing, path).count() == 0


def test_matrices_give_every_document_back(odd, nothing, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    restored: Counter = Counter()
    long_text = {}
    for row in token_files.packed_token_rows(odd, path, capacity=64).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 64
        for doc_id, start, a, b in zip(row.doc_ids, row.starts, row.segment_ends, row.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            if doc_id == 6:
                long_text[start] = ids[a:b].tolist()
            else:
                restored[doc_id, tuple(ids[a:b].tolist())] += 1
    assert restored == Counter((i, tuple(library_ids(vocabularies, t))) for i, t, *_ in ODD_ROWS if i != 6)
    assert sum((long_text[s] for s in sorted(long_text)), []) == library_ids(vocabularies, ODD_ROWS[7][1])
    assert token_files.packed_token_rows(nothing, path).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert token_files.best_fit_decreasing([6, 4, 3, 7], 10) == [[3, 2], [0, 1]]
    assert token_files.best_fit_decreasing([], 10) == []


def best_score(text: str, scores: dict[str, float], unknown: float) -> float:
    """Highest sum over all ways to cut ``text``, character by character."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            piece = text[start:end]
            if piece in scores:
                best[end] = max(best[end], best[start] + scores[piece])
            elif end == start + 1:
                best[end] = max(best[end], best[start] + unknown)
    return best[-1]


def test_segments_have_the_best_score():
    letters = random.Random(5)
    vocabulary = {"".join(letters.choices("abé ", k=letters.randint(1, 4))): -letters.uniform(1, 9) for _ in range(40)}
    numbered = {p: (i, s) for i, (p, s) in enumerate(vocabulary.items())}
    id_bytes = {i: p.encode() for p, (i, _) in numbered.items()} | {1000 + b: bytes([b]) for b in range(256)}
    model = pieces.UnigramModel(numbered, [1000 + b for b in range(256)], id_bytes)
    texts = ["".join(letters.choices("abé x", k=letters.randint(1, 30))) for _ in range(200)]
    for text, ids in zip(texts, model.segment([t.encode() for t in texts])):
        assert b"".join(id_bytes[i] for i in ids) == text.encode()
        # A character outside the vocabulary is one unknown step, however many bytes it has.
        unknown = {c for c in text if c not in vocabulary}
        score = sum(vocabulary[id_bytes[i].decode()] for i in ids if i < 1000)
        plain = b"".join(id_bytes[i] for i in ids if i >= 1000).decode()
        assert set(plain) <= unknown
        assert abs(score + len(plain) * model.unknown - best_score(text, vocabulary, model.unknown)) < 1e-6


def test_pieces_decode_to_the_text(odd, nothing, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    found = pieces.encoded_pieces(odd, path).collect()
    assert len(found) == len(ODD_ROWS) and all(r.restored and r.n_pieces == len(r.piece_ids) for r in found)
    assert {r.n_pieces for r in found if r.doc_id in (3, 4)} == {0}
    assert pieces.encoded_pieces(nothing, path).count() == 0
