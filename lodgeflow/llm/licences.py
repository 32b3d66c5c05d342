"""Licence detection from known sentences and the order they stand in."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.batches import id_and_text, map_batches, read_table, utf8

# Sentences of public licence texts and notices, by identifier. They are
# compared without case, punctuation and line breaks; "#" stands for a version.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software and associated documentation files (the \"Software\"), to deal in the Software without"
    " restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,"
    " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished"
    " to do so, subject to the following conditions",
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies"
    " or substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version #",
    "apache-notice-defined": 'Licensed under the Apache License, Version # (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the"
    " License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either"
    " express or implied",
    "gpl-notice": "This work is licensed under the GNU General Public License, version #",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms"
    " of the GNU General Public License as published by the Free Software Foundation, either version # of the"
    " License, or (at your option) any later version",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution",
    "bsd-no-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used"
    " to endorse or promote products derived from this software without specific prior written permission",
    "lgpl-redistribute": "This library is free software; you can redistribute it and/or modify it under the terms"
    " of the GNU Lesser General Public License as published by the Free Software Foundation; either version # of the"
    " License, or (at your option) any later version",
    "lgpl-redistribute-program": "This program is free software: you can redistribute it and/or modify it under the"
    " terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version #"
    " of the License, or (at your option) any later version",
    "agpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms"
    " of the GNU Affero General Public License as published by the Free Software Foundation, either version # of the"
    " License, or (at your option) any later version",
    "gpl-title": "GNU General Public License Version #, # June #",
    "gpl-title-month": "GNU General Public License Version #, June #",
    "lgpl-title": "GNU Lesser General Public License Version #, # June #",
    "lgpl-title-february": "GNU Lesser General Public License Version #, February #",
    "agpl-title": "GNU Affero General Public License Version #, # November #",
    "apache-title": "Apache License Version #, January #",
    "mpl-title": "Mozilla Public License Version #",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. #",
    "epl-title": "Eclipse Public License - v #",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without"
    " fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense-release": "This is free and unencumbered software released into the public domain",
    "cc-by-notice": "Licensed under CC BY #",
    "cc-by-sa-notice": "Licensed under CC BY-SA #",
    "cc-by-nc-notice": "Licensed under CC BY-NC #",
    "gpl-redistribute-only": "This program is free software; you can redistribute it and/or modify it under the terms"
    " of the GNU General Public License version # as published by the Free Software Foundation",
    "gpl-redistribute-only-of": "This program is free software; you can redistribute it and/or modify it under the"
    " terms of the GNU General Public License as published by the Free Software Foundation; version # of the License",
    "boost-title": "Boost Software License - Version # - August 17th, #",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
    " software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display,"
    " distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit"
    " third-parties to whom the Software is furnished to do so, all subject to the following",
    "mit-title": "MIT License",
    "mit-title-the": "The MIT License",
    "mit-title-short": "The MIT License (MIT)",
    "bsd-title": "BSD #-Clause License",
    "isc-title": "ISC License",
    "cc-zero-notice": "To the extent possible under law, the author has waived all copyright and related or"
    " neighboring rights to this work",
}

#: Licence name and the sentences it needs, in order. "#" takes the version of
#: the first sentence. Earlier rules win, so the fuller text goes first.
RULES = [
    ("BSD-3-Clause", ("bsd-source", "bsd-binary", "bsd-no-endorsement")),
    ("BSD-2-Clause", ("bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("Apache-#", ("apache-notice", "apache-compliance", "apache-as-is")),
    ("Apache-#", ("apache-notice-defined", "apache-compliance", "apache-as-is")),
    ("Apache-#", ("apache-notice",)),
    ("Apache-#", ("apache-notice-defined",)),
    ("GPL-#-or-later", ("gpl-redistribute",)),
    ("GPL-#", ("gpl-notice",)),
    ("CC-BY-NC-#", ("cc-by-nc-notice",)),
    ("CC-BY-SA-#", ("cc-by-sa-notice",)),
    ("CC-BY-#", ("cc-by-notice",)),
    ("CC0-1.0", ("cc-zero-notice",)),
    ("LGPL-#-or-later", ("lgpl-redistribute",)),
    ("LGPL-#-or-later", ("lgpl-redistribute-program",)),
    ("AGPL-#-or-later", ("agpl-redistribute",)),
    ("GPL-#", ("gpl-title",)),
    ("GPL-#", ("gpl-title-month",)),
    ("LGPL-#", ("lgpl-title",)),
    ("LGPL-#", ("lgpl-title-february",)),
    ("AGPL-#", ("agpl-title",)),
    ("Apache-#", ("apache-title",)),
    ("MPL-#", ("mpl-title",)),
    ("MPL-#", ("mpl-notice",)),
    ("EPL-#", ("epl-title",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense-release",)),
    ("GPL-#", ("gpl-redistribute-only",)),
    ("GPL-#", ("gpl-redistribute-only-of",)),
    ("BSL-#", ("boost-title",)),
    ("BSL-1.0", ("boost-grant",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-title-the",)),
    ("MIT", ("mit-title-short",)),
    ("BSD-#-Clause", ("bsd-title",)),
    ("ISC", ("isc-title",)),
    ("#", ("identifier tag",)),
]

#: Names that follow "licensed under" and the like anywhere in a sentence.
NAMES = {
    "MIT": r"(?:mit|expat)",
    "Apache-#": r"apache(?: software)?",
    "LGPL-#": r"(?:gnu )?(?:lesser general public|lgpl)",
    "AGPL-#": r"(?:gnu )?(?:affero general public|agpl)",
    "GPL-#": r"(?:gnu )?(?:general public|gpl)",
    "MPL-#": r"(?:mozilla public|mpl)",
    "EPL-#": r"(?:eclipse public|epl)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": r"isc",
    "Unlicense": r"unlicense",
    "BSL-#": r"boost(?: software)?",
    "CC-BY-NC-SA-#": r"creative commons attribution non ?commercial share ?alike",
    "CC-BY-NC-ND-#": r"creative commons attribution non ?commercial no ?deriv(?:ative)?s",
    "CC-BY-NC-#": r"creative commons attribution non ?commercial",
    "CC-BY-SA-#": r"creative commons attribution share ?alike",
    "CC-BY-ND-#": r"creative commons attribution no ?deriv(?:ative)?s",
    "CC-BY-#": r"creative commons attribution",
}
NAMED = (
    r"(?:the |an? )?(?:" + "|".join(f"({name})" for name in NAMES.values()) + ")"
    r"\b(?: licen[sc]e)?(?: ?(?:version |v ?)?(\d+(?:\.\d+)*))?( or (?:any )?later)?"
)
NOTICE = re.compile(
    r"\b(?:licen[sc]ed|released|distributed|available|published|provided) under (?:either (?:of )?)?"
    r"(?:(?:the )?terms of (?:either (?:of )?)?)?" + NAMED
)
#: A further licence of the same notice.
ANOTHER = re.compile(" (?:and|or) " + NAMED)
#: What turns a notice that follows it within two words into its opposite.
DENIAL = re.compile(r"\b(?:not(?! only)|never|no longer|neither|nor|cannot|(?:is|are|was|were)n t)(?: \w+){0,2} $")
#: Licences after the tag that source files carry, joined by AND or OR.
TAG = "spdx license identifier"
TAGGED = re.compile(r"[ \t(]*([A-Za-z][\w.+-]*)(?:[ \t]+WITH[ \t]+[\w.-]+)?[ \t)]*(?:\b(?:AND|OR)\b)?")
RULES += [(name + later, (f"{name}{later} by name",)) for name in NAMES for later in ("", "-or-later")]

VERSION = re.compile(r"\b\d+(?:\.\d+)*\b")
#: Stands for a number in lower-cased text, where no capital can occur.
NUMBER = "V"
NOT_WORDS = re.compile(r"[\W_]+")
#: The name that a no-endorsement clause protects; it may be any organisation's.
PROTECTED = re.compile(r"\b([Nn]either\s+the\s+name\s+of)\s.{1,200}?\s(nor\s+the\s+names\s+of)\b", re.DOTALL)
#: What begins the lines of a comment in source code.
COMMENT_MARK = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+)", re.MULTILINE)
#: A sentence ends at a stop or colon before white space, or at an empty line.
SENTENCE_END = re.compile(r"(?<=[.:;,])\s+|\n\s*\n")


def normalise(sentence: str) -> tuple[str, str]:
    """The sentence without case, punctuation and numbers, and its first number."""
    version = VERSION.search(sentence)
    plain = NOT_WORDS.sub(" ", VERSION.sub(NUMBER, sentence.lower())).strip()
    return plain, version[0] if version else ""


def named_licences(clauses: list[str]) -> list[tuple[str, str]]:
    """The licences that a notice in the first clause names; the notice may go on in the next one."""
    first = re.sub(r"[^\w.]+", " ", clauses[0].lower())
    text = re.sub(r"[^\w.]+", " ", " ".join(clauses).lower())
    licences = []
    for notice in NOTICE.finditer(text):
        if notice.start() >= len(first) or DENIAL.search(text[: notice.start()]):
            continue
        named = notice
        while named:
            *names, version, later = named.groups()
            name = next(name for name, said in zip(NAMES, names) if said)
            licences.append((f"{name}{'-or-later' if later and '#' in name else ''} by name", version or ""))
            named = ANOTHER.match(text, named.end())
    return licences


def tagged_licences(expression: str) -> list[tuple[str, str]]:
    """The licences of an identifier tag, named as notices name them (GPL-2.0-only is GPL-2)."""
    licences, at = [], 0
    while found := TAGGED.match(expression, at):
        name = re.sub(r"^([AL]?GPL-\d)\.0(?=\D|$)", r"\1", found[1].rstrip("."))
        licences.append(("identifier tag", re.sub(r"\+$", "-or-later", name.removesuffix("-only"))))
        at = found.end()
        if not found[0].endswith(("AND", "OR")):
            break
    return licences


class SentenceTable:
    """Finds known sentences, whether one fills a line, wraps over lines or has commas inside."""

    def __init__(self, sentences: dict[str, str] = SENTENCES):
        self.known = {normalise(text.replace("#", "0"))[0]: name for name, text in sentences.items()}
        # Every known sentence is a run of clauses; its first clause leads to it.
        self.openings: dict[str, int] = {}
        for text in sentences.values():
            clauses = [normalise(c)[0] for c in SENTENCE_END.split(text.replace("#", "0"))]
            opening = clauses[0]
            self.openings[opening] = max(self.openings.get(opening, 0), len(clauses))

    def identify(self, text: str) -> list[tuple[str, str]]:
        """``(sentence identifier, version)`` of the known sentences, in text order."""
        found: list[tuple[str, str]] = []
        text = PROTECTED.sub(r"\1 the copyright holder \2", COMMENT_MARK.sub("", text))
        for block in re.split(r"\n\s*\n", text):
            whole = self._scan(SENTENCE_END.split(block))
            if "\n" in block:
                lines = [c for line in block.split("\n") for c in SENTENCE_END.split(line)]
                by_line = self._scan(lines)
                whole = by_line if len(by_line) > len(whole) else whole
            found += whole
        return found

    def _scan(self, clauses: list[str]) -> list[tuple[str, str]]:
        found, at = [], 0
        plain = [normalise(c)[0] for c in clauses]
        while at < len(clauses):
            for length in range(self.openings.get(plain[at], 0), 0, -1):
                name = self.known.get(" ".join(plain[at : at + length]))
                if name:
                    found.append((name, normalise(" ".join(clauses[at : at + length]))[1]))
                    at += length - 1
                    break
            else:
                if " under " in plain[at]:
                    found += named_licences(clauses[at : at + 2])
                elif plain[at].endswith(TAG) and at + 1 < len(clauses):
                    found += tagged_licences(clauses[at + 1])
            at += 1
        return found


def match_rules(found: list[tuple[str, str]], rules=RULES) -> list[str]:
    """Licences whose sentences follow one another; a sentence counts for one licence only."""
    names, licences, at = [name for name, _ in found], [], 0
    while at < len(found):
        for licence, needed in rules:
            if tuple(names[at : at + len(needed)]) == needed:
                licences.append(licence.replace("#", found[at][1] or "unversioned"))
                at += len(needed) - 1
                break
        at += 1
    return list(dict.fromkeys(licences))


def licence_scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, sentences, licences)``, one row per input row.

    ``sentences`` are the known licence sentences in text order, ``licences``
    the licences their sequence amounts to, each once. Texts without any, NULL
    and empty ones get empty lists. Repeated rows and NULL ids give a row each;
    other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SentenceTable()
        for batch in batches:
            found = [table.identify(text.decode()) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([[name for name, _ in x] for x in found], pa.list_(pa.string())),
                    pa.array([match_rules(x) for x in found], pa.list_(pa.string())),
                ],
                names=["doc_id", "sentences", "licences"],
            )

    return map_batches(
        id_and_text(documents, id_col, text_col),
        scan,
        "doc_id long, sentences array<string>, licences array<string>",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document, to keep restricted text out of a corpus."""
    return licence_scan(read_table(spark, folder, "documents"))
