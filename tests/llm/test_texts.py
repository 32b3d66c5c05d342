"""Near-duplicates, likelihoods, licences, repetition rules, toxicity and exact search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import language_model, licences, near_duplicates, quality, recurrent, topk, toxicity

from .conftest import ODD_ROWS


def groups_by_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts: dict[int, str | None] = {}
    for group in range(12):
        base = [word() for _ in range(draw.choice([3, 8, 60, 200, 900]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 60))):
                copy[draw.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy)
    rows = [(i * 7 % 144, t) for i, t in texts.items()]
    found = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = groups_by_brute_force(dict(rows))
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(odd, nothing):
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.duplicate_groups(odd).collect())
    assert found == Counter(
        {(1, 1, True): 2, (2, 1, False): 1, (None, None, True): 1} | {(i, i, True): 1 for i in range(3, 9)}
    )
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(ODD_ROWS) - 1
    assert near_duplicates.duplicate_groups(nothing).count() == 0


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(400)]
    near = [f"x{i}" if i % 50 == 25 else w for i, w in enumerate(words)]  # 356 of 436 shingles are shared
    far = [f"y{i}" if i % 40 == 20 else w for i, w in enumerate(words)]  # 346 of 446 with the first text
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, table, "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_odd_sketch_estimates_the_difference():
    draw = np.random.default_rng(2)
    common, a, b = (np.unique(draw.integers(0, 2**64, n, np.uint64)) for n in (900, 50, 60))
    (n_a, x), (n_b, y) = (near_duplicates.odd_sketch(np.union1d(common, own)) for own in (a, b))
    odd_bits = np.unpackbits((x ^ y).view(np.uint8)).sum()
    differing = -near_duplicates.SKETCH_BITS / 2 * math.log(1 - 2 * odd_bits / near_duplicates.SKETCH_BITS)
    assert abs(differing - 110 * n_a / 950) < 35 and n_b > 700


def test_sketches_let_pairs_at_the_threshold_pass(spark):
    draw = np.random.default_rng(5)
    rows = []
    for pair in range(3000):
        union = draw.integers(0, 2**64, (100, 300, 1000)[pair % 3], np.uint64)
        shared, own = np.split(union, [len(union) * 85 // 100])
        sides = [np.sort(np.concatenate([shared, part])) for part in np.array_split(own, 2)]
        rows.append([x for side in sides for n, bits in [near_duplicates.odd_sketch(side)] for x in (len(side), n, bits.tolist())])
    table = spark.createDataFrame(rows, "n_a long, m_a int, s_a array<long>, n_b long, m_b int, s_b array<long>")
    for x in "ab":
        words = [F.col(f"s_{x}")[i].alias(f"s{i}") for i in range(near_duplicates.SKETCH_WORDS)]
        side = F.struct(F.col(f"n_{x}").alias("n_shingles"), F.col(f"m_{x}").alias("samples"), *words)
        table = table.withColumn(x, side)
    assert table.where(~near_duplicates.may_be_similar("a", "b", 85)).count() <= 3


def test_network_gradient():
    layout, draw = recurrent.Layout(np.array([0, 1, 4, 9])), np.random.default_rng(0)
    p = recurrent.initial(layout, draw.integers(1, 50, 12))
    p = {k: (v + draw.normal(0, 0.3, v.shape)).astype(np.float64) for k, v in p.items()}
    words, state = draw.integers(0, 12, (5, 3)), draw.normal(0, 1, (3, recurrent.STATE))
    used = np.ones((5, 3), bool)

    def loss(p):
        before, _ = recurrent.run_states(p, words, state, None)
        flat = before.reshape(-1, recurrent.STATE).astype(float)
        return -recurrent.log_probabilities(p, layout, flat, words.ravel()).mean()

    found, _ = recurrent.gradients(p, layout, words, used, state)
    for name in p:
        at = np.unravel_index(np.argmax(np.abs(found[name])), found[name].shape)
        up, down = ({k: v.copy() for k, v in p.items()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        assert found[name][at] == pytest.approx((loss(up) - loss(down)) / 2e-2, rel=0.02, abs=1e-4)


def test_state_is_carried_and_texts_stay_apart():
    layout = recurrent.Layout(np.array([0, 3, 8]))
    p = recurrent.initial(layout, np.arange(1, 13))
    draw = np.random.default_rng(4)
    p = {k: (v + draw.normal(0, 0.2, v.shape)).astype(np.float32) for k, v in p.items()}
    texts = [draw.integers(0, 12, n).astype(np.int32) for n in (1, 300, 7, 64, 65, 2)]
    together = recurrent.score_texts(p, layout, texts, lanes=2, window=16)
    alone = [recurrent.score_texts(p, layout, [t], window=1000)[0] for t in texts]
    assert np.allclose(together, alone, rtol=1e-4)


def test_network_learns_from_every_token(spark):
    texts = ["a b c"] * 30 + [" ".join(f"w{i}" for i in range(n)) for n in (63, 64, 700)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    vocabulary = language_model.Vocabulary.of(language_model.word_counts(table))
    windows = language_model.training_windows(table, spark.sparkContext.broadcast(vocabulary)).collect()
    learned = sum((np.frombuffer(w.units, np.int16) >= 0).sum() for w in windows)
    assert learned == vocabulary.tokens == sum(len(t.split()) + 1 for t in texts)
    in_round = Counter(w["round"] for w in windows).values()
    assert len(in_round) == language_model.ROUNDS and max(in_round) - min(in_round) <= 1


def test_likelihoods(spark, odd, nothing):
    draw = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    rows = [(i, " ".join(draw.choices(tongues[i % 2], k=120))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.likelihoods(table, table.where("doc_id % 7 != 2")).collect()
    counts = Counter(w for i, t in rows if i % 7 != 2 for w in [*t.split(), "\n"])
    total, texts = sum(counts.values()), dict(rows)
    for r in found:
        tokens = [*texts[r.doc_id].split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (121, 121, total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in found if r.doc_id % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.likelihoods(odd, odd).count() == len(ODD_ROWS)
    assert language_model.likelihoods(nothing, nothing).count() == 0
    assert language_model.likelihoods(odd, nothing).where("score < 0 AND n_known = 0").count() == len(ODD_ROWS)


def test_licences(spark, odd, nothing):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated'
        ' documentation files (the "Software"), to deal\nin the Software without restriction, including without'
        " limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of"
        " the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following"
        " conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or"
        " substantial portions of the Software.\n"
    )
    rows = [
        (1, mit),
        (2, "Prose without a stop\nLicensed under the Apache License, Version 2.0.\nMore"),
        (3, "This work is licensed under the GNU General Public License, version 3. Released under the MIT License."),
        (4, "A licence is granted to nobody."),
    ]
    found = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["GPL-3", "MIT"], 4: []}
    assert licences.licence_scan(odd).where("size(licences) = 0").count() == len(ODD_ROWS)
    assert licences.licence_scan(nothing).count() == 0


def test_licences_in_source_comments():
    header = [
        "Copyright 2020 Somebody",
        "",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "you may not use this file except in compliance with the License.",
    ]
    for mark in ("# ", "// ", " * ", "-- ", ""):
        found = licences.SentenceTable().identify("\n".join(mark + line for line in header))
        assert found == [("apache-notice-defined", "2.0"), ("apache-compliance", "")]
        assert licences.match_rules(found) == ["Apache-2.0"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("This project is not licensed under the MIT License.", []),
        ("The code is released under the terms of the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("It is distributed under the GNU GPL v3 or later.", ["GPL-3-or-later"]),
        (
            "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser"
            " General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or"
            " (at your option) any later version.",
            ["LGPL-2.1-or-later"],
        ),
        (
            "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero"
            " General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
            "(at your option) any later version.",
            ["AGPL-3-or-later"],
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was"
            " not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
            ["MPL-2.0"],
        ),
        (
            "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby"
            " granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
            ["ISC"],
        ),
        (
            "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License"
            " 2.0 which is available at\nhttps://www.eclipse.org/legal/epl-2.0/",
            ["EPL-2.0"],
        ),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("# SPDX-License-Identifier: MIT\n# Copyright 2020 Ann", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", ["GPL-2", "BSD-3-Clause"]),
        ("SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"]),
        ("MIT License\n\nCopyright (c) 2020 Ann", ["MIT"]),
        ("BSD 3-Clause License\nCopyright (c) 2020, Ann", ["BSD-3-Clause"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Boost Software License - Version 1.0 - August 17th, 2003", ["BSL-1.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        (
            "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General"
            " Public License version 2 as\npublished by the Free Software Foundation.",
            ["GPL-2"],
        ),
        ("The software is never released under the GPL.", []),
        ("It isn't yet available under the MIT License.", []),
        ("It is not only licensed under the MIT License.", ["MIT"]),
        (
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer.\nRedistributions in binary form must reproduce the above copyright notice, this list of"
            " conditions and the following disclaimer in the documentation and/or other materials provided with the"
            " distribution.\nNeither the name of the University of California, Berkeley nor the names of its contributors"
            " may be used to endorse or promote products derived from this software without specific prior written permission.",
            ["BSD-3-Clause"],
        ),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nGNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-2", "GPL-3"]),
    ],
)
def test_common_licences(text, expected):
    assert licences.match_rules(licences.SentenceTable().identify(text)) == expected


def repeated_by_brute_force(words: list[str]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)})


def test_repetition(odd, nothing):
    draw = random.Random(9)
    for n in (0, 1, 7, 8, 9, 16, 50, 400):
        words = draw.choices("ab", k=n) if n < 60 else draw.choices([f"é{i}" for i in range(300)], k=n // 2) * 2
        text = " ".join(words) + "\n\nsame line\nsame line\n \n"
        found = quality.measure(text.encode())
        words += ["same", "line", "same", "line"]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert (found.n_dup_lines, found.n_repeat_words) == (1, repeated_by_brute_force(words))
    clean = quality.measure(" ".join(f"w{i}" for i in range(100)).encode())
    assert clean.kept and not quality.measure(b"buy now " * 60).kept
    assert quality.repetition_report(odd).where("base_failed AND NOT kept").count() == len(ODD_ROWS)
    assert quality.keep_varied(odd).columns == odd.columns
    assert quality.repetition_report(nothing).count() == quality.keep_varied(nothing).count() == 0


def test_toxicity(spark, odd, nothing):
    draw = random.Random(6)
    plain = [f"{a}{b}" for a in ("sun", "tree", "lake", "grubber") for b in "aeiou"]
    rows, labels = [], []
    for i in range(200):
        words = draw.choices(plain, k=60)
        if i % 4 == 0:  # "grubbin" stands in for an insult in this invented language
            words[draw.randrange(60)] = draw.choice(["grubbin", "Grubbing", "grubbin!"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    lexicon = toxicity.fit_lexicon(documents, known.where("doc_id % 3 != 0 OR doc_id IS NULL"))
    found = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(documents, lexicon).collect()}
    assert found == dict(labels)
    disguised = spark.createDataFrame([(1, "sune GRU88ІN lakea"), (2, "sune lakea")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.toxicity_scores(disguised, lexicon).orderBy("doc_id").collect()] == [1, 0]
    assert toxicity.toxicity_scores(odd, lexicon).where("score = 0").count() == len(ODD_ROWS)
    assert toxicity.drop_toxic(odd, lexicon).columns == odd.columns
    assert toxicity.drop_toxic(nothing, lexicon).count() == 0
    unfitted = toxicity.fit_lexicon(documents, known.where("false"))
    assert toxicity.toxicity_scores(documents, unfitted).where("score > 0").count() == 0


def test_exact_search(spark):
    draw = np.random.default_rng(8)
    values = draw.normal(0, 1, (300, 5)).round(1)
    values[50:120] = values[50]  # many ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    odd = [(900, None, 0), (901, [1.0, None, 0, 0, 0], 0), (902, [float("nan")] * 5, 0), (903, [], 0), (904, [1.0, 2.0], 0)]
    odd += [(905, [float("inf"), 0, 0, 0, 0], 0)]
    table = spark.createDataFrame(
        [(i, None if v is None else [None if x is None else float(x) for x in v], s) for i, v, s in rows + odd],
        "vec_id long, embedding array<double>, score int",
    )
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.nearest(table, table.where("vec_id % 10 = 0"), k=7).collect()}
    whole = np.floor(values * 1024).astype(int)
    expected = set()
    for q in range(0, 300, 10):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    assert found == expected
    assert topk.nearest(table.where("false"), table).count() == 0


def test_nearest_sends_no_tiles_through_the_driver(spark, tmp_path):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "vectors"))
    table = spark.read.parquet(str(tmp_path / "vectors"))
    found = topk.nearest(table, table.where("vec_id % 10 = 0"))
    assert found.count() == 200
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_products_beyond_floating_point_stay_exact():
    big = np.array([[2**30 + 1, 3]], np.int64)
    assert topk.inner_products(big, big)[0, 0] == (2**30 + 1) ** 2 + 9


def test_a_large_group_needs_about_one_link_a_text(spark, monkeypatch):
    draw = random.Random(12)
    base = [f"w{draw.randrange(5000)}" for _ in range(200)]
    rows = []
    for i in range(2000):
        copy = list(base)
        copy[draw.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    sizes = []
    confirm = near_duplicates.confirmed

    def counted(pairs, texts, percent):
        sizes.append(pairs.count())
        return confirm(pairs, texts, percent)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    found = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    assert sizes[0] <= 2000 and sum(sizes) <= 2200


def test_known_sentences_equal_a_plain_search():
    draw, table = random.Random(5), licences.SentenceTable()
    plain = {name: licences.normalise(text.replace("#", "0"))[0] for name, text in licences.SENTENCES.items()}
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 6)):
            prose = " ".join(draw.choices(["river", "stone", "of", "license", "copy"], k=draw.randint(2, 9)))
            parts.append(draw.choice([prose, draw.choice(list(licences.SENTENCES.values())).replace("#", "2")]))
        words = " ".join(f"{part}." for part in parts).split()
        text = "".join(word + draw.choice("    \n") for word in words)
        left, expected = f" {licences.normalise(text)[0]} ", []
        for name, sentence in sorted(plain.items(), key=lambda item: -len(item[1])):
            while (at := left.find(f" {sentence} ")) >= 0:
                expected.append((at, name))
                left = left[: at + 1] + "." * len(sentence) + left[at + 1 + len(sentence) :]
        assert [name for name, _ in table.identify(text)] == [name for _, name in sorted(expected)], text


def test_density_equals_a_search_word_by_word():
    draw = random.Random(7)
    weights = {" du": 2.0, " dumb": 3.0, " dumb ": 2.5, " dumbo ": 0.0, " duck ": 0.0, " oaf ": 4.0, " big dumb ": 0.0, " dumb oaf song ": 0.0}
    automaton = toxicity.Lexicon(weights).automaton()
    for _ in range(300):
        words = draw.choices(["dumb", "Dumbo", "duck", "dull", "oaf", "big", "song", "cat"], k=draw.randint(0, 12))
        folded, total = toxicity.fold(", ".join(words)), 0.0
        excused = set()
        for phrase in (["big", "dumb"], ["dumb", "oaf", "song"]):
            for i in range(len(words)):
                if words[i : i + len(phrase)] == phrase:
                    excused |= set(range(i, i + len(phrase)))
        for i, word in enumerate(words):
            fitting = {e: w for e, w in weights.items() if f" {word.lower()} ".startswith(e)}
            if fitting and i not in excused:
                longest = max(fitting, key=len)
                total += fitting[longest] and max(fitting.values())
        assert toxicity.density(folded, automaton) == pytest.approx(total / math.log2(4 + folded.count(" ")))


def test_harmless_phrases_around_an_insult_are_learned(spark):
    # Made-up labels: "zorg" insults, but not in the name of a dish.
    toxic = [(i, f"you zorg {i * 'x'} person", 1) for i in range(30)]
    clean = [(100 + i, f"we cook {'hot zorg soup' if i % 20 == 0 else 'rice'} on day {i * 'y'}", 0) for i in range(60)]
    documents = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(documents, documents.select("doc_id", "toxic"))
    automaton = lexicon.automaton()
    assert lexicon.weights[" hot zorg soup "] == 0
    assert toxicity.density(toxicity.fold("Hot zorg soup, please"), automaton) == 0
    assert toxicity.density(toxicity.fold("Hot soup, zorg!"), automaton) > 0


def test_no_exception_of_the_lexicon_is_left_out(spark):
    harmless = [f"foul{i:05}x".translate(str.maketrans("0123456789", "bcdfghjkmn")) for i in range(21_000)]
    rows = [(i, "foul words", 1) for i in range(40)] + [(100 + i, " ".join(harmless), 0) for i in range(2)]
    rows += [(200 + i, "kind words", 0) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(documents, documents.select("doc_id", "toxic"))
    assert all(lexicon.weights.get(f" {word} ") == 0 for word in harmless)
