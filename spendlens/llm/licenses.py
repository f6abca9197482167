"""License texts and notices inside documents, found by templates with markup.

A template is the wording of a license with marked regions: ``[...]`` may be left
out, ``(a|b)`` may read either way, and ``{9}`` stands for up to nine words of any
kind, such as a holder's name. The rest is mandatory and must match word for word.
All templates are compiled into one automaton that reads a document's words once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import PLAIN, plain_words, read_corpus

#: Short wordings that name a license, with the label each stands for.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

_GRANT = "(licensed|released|distributed|available|published|provided) [and distributed] under [the terms (of|and conditions of)] [the] "
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1] Redistributions of source code must retain the [above] copyright notice, this list of
conditions and the following disclaimer. [2] Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED [BY {12}] "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

#: License texts and notices as their publishers word them, with the regions that may differ.
TEMPLATES = [
    ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files [(the "Software")], to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice [(including the next paragraph)] shall be included in all copies or substantial portions of the Software.
        [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.]""", "mit"),
    (_GRANT + "(mit|expat|x11) license", "mit"),
    ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""", "isc"),
    (_GRANT + "isc license", "isc"),
    (_BSD_TERMS + _BSD_DISCLAIMER, "bsd-2-clause"),
    (_BSD_TERMS + "[3] Neither the name of {12} nor the names of {4} contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission. " + _BSD_DISCLAIMER, "bsd-3-clause"),
    (_GRANT + "(bsd 2 clause|2 clause bsd|simplified bsd) license", "bsd-2-clause"),
    (_GRANT + "(bsd 3 clause|3 clause bsd|new bsd|modified bsd) license", "bsd-3-clause"),
    ("Licensed under the Apache License, Version 2.0 [the License]; you may not use this {3} except in compliance with the License.",
     "apache-2"),
    (_GRANT + "apache [software] license [version] 2 [0]", "apache-2"),
    ("modify it under the terms of the GNU General Public License as published by the Free Software Foundation, [either] "
     "version 2 [of the License]", "gpl-2"),
    ("modify it under the terms of the GNU General Public License as published by the Free Software Foundation, [either] "
     "version 3 [of the License]", "gpl-3"),
    (_GRANT + "(gnu general public license [gpl]|gnu gpl|gpl) (version 2|v2|2) [0] [only|or later]", "gpl-2"),
    (_GRANT + "(gnu general public license [gpl]|gnu gpl|gpl) (version 3|v3|3) [0] [only|or later]", "gpl-3"),
    (_GRANT + "(gnu lesser general public license [lgpl]|gnu lgpl|lgpl) (version|v) (2 1|3) [0] [only|or later]", "lgpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    (_GRANT + "mozilla public license [version|v] 2 [0]", "mpl-2"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("(cc by|creative commons attribution) (1|2|3|4) (0|5) [international|unported|generic] [license]", "cc-by"),
    ("(cc by sa|creative commons attribution (sharealike|share alike)) (1|2|3|4) (0|5) [international|unported|generic] [license]",
     "cc-by-sa"),
    ("(cc by nc|creative commons attribution (noncommercial|non commercial)) (1|2|3|4) (0|5) [international|unported|generic] "
     "[license]", "cc-by-nc"),
    ("(cc by nc sa|creative commons attribution (noncommercial|non commercial) (sharealike|share alike)) (1|2|3|4) (0|5) "
     "[international|unported|generic] [license]", "cc-by-nc-sa"),
    ("(cc by nc nd|creative commons attribution (noncommercial|non commercial) (noderivs|noderivatives|no derivatives)) (1|2|3|4) "
     "(0|5) [international|unported|generic] [license]", "cc-by-nc-nd"),
    ("(cc0 1 0|creative commons zero) [universal]", "cc0"),
]
_TOKEN = re.compile(rb"[\[\]()|]|\{\d+\}|[0-9a-z\x80-\xff]+")
_MARKUP = bytes(b if chr(b) in "[]()|{}" else PLAIN[b] for b in range(256))


class TemplateAutomaton:
    """Every template's words as states of one automaton; a state reads one word, or any word."""

    def __init__(self, templates: Sequence[str]):
        self.reads: list[bytes | None] = []
        self.follow: list[set[int]] = []
        self.accepts: dict[int, int] = {}
        self.first: dict[bytes, list[int]] = {}
        for number, template in enumerate(templates):
            tokens = _TOKEN.findall(template.encode().translate(_MARKUP))
            first, last, skippable = self._choice(tokens)
            if tokens or skippable or any(self.reads[s] is None for s in first):
                raise ValueError(f"a template needs balanced regions and a mandatory beginning: {template[:60]!r}")
            self.accepts |= dict.fromkeys(last, number)
            for state in sorted(first):
                self.first.setdefault(self.reads[state], []).append(state)

    def _state(self, word: bytes | None) -> tuple[set[int], set[int], bool]:
        self.reads.append(word)
        self.follow.append(set())
        return {len(self.reads) - 1}, {len(self.reads) - 1}, False

    def _then(self, a: tuple, b: tuple) -> tuple[set[int], set[int], bool]:
        """``a`` followed by ``b``; each is its first states, its last states and whether it can be skipped."""
        for state in a[1]:
            self.follow[state] |= b[0]
        return a[0] | b[0] if a[2] else a[0], b[1] | a[1] if b[2] else b[1], a[2] and b[2]

    def _choice(self, tokens: list[bytes]) -> tuple[set[int], set[int], bool]:
        """Consume ``tokens`` up to the region's end: alternatives, each a run of words and regions."""
        options, run = [], (set(), set(), True)
        while tokens and tokens[0] not in (b")", b"]"):
            token = tokens.pop(0)
            if token == b"|":
                options.append(run)
                run = (set(), set(), True)
            elif token in (b"(", b"["):
                region = self._choice(tokens)
                if not tokens or tokens.pop(0) != {b"(": b")", b"[": b"]"}[token]:
                    raise ValueError("a region isn't closed")
                run = self._then(run, region if token == b"(" else (*region[:2], True))
            elif token.startswith(b"{"):
                free = (set(), set(), True)
                for _ in range(int(token[1:-1])):
                    free = (*self._then(self._state(None), free)[:2], True)
                run = self._then(run, free)
            else:
                run = self._then(run, self._state(token))
        options.append(run)
        return set().union(*(o[0] for o in options)), set().union(*(o[1] for o in options)), any(o[2] for o in options)

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, first word, word after the last) of all matches in order.

        Of matches that begin alike the longest counts. Where matches of one
        template meet in the same state, only the one that began first goes on.
        """
        starts = [i for i, word in enumerate(words) if word in self.first]
        found: dict[tuple[int, int], int] = {}
        active: dict[int, int] = {}
        at = next_start = 0
        while active or next_start < len(starts):
            if not active:
                at = starts[next_start]
            if at == len(words):
                break
            word, reached = words[at], {}
            for state, begin in active.items():
                for after in self.follow[state]:
                    if (self.reads[after] is None or self.reads[after] == word) and begin < reached.get(after, at):
                        reached[after] = begin
            if next_start < len(starts) and starts[next_start] == at:
                next_start += 1
                for state in self.first[word]:
                    reached.setdefault(state, at)
            at += 1
            for state in reached.keys() & self.accepts.keys():
                found[self.accepts[state], reached[state]] = at
            active = reached
        return sorted((template, begin, end) for (template, begin), end in found.items())


def find_templates(text: Column, templates: Sequence[str]) -> Column:
    """Struct of n_words and places, an array of (template, start, end) in words, for every text.

    Null and empty texts have no words and no places; a place's template is its
    position in ``templates``, its end the word after its last.
    """
    automaton = TemplateAutomaton(templates)

    @F.pandas_udf("n_words long, places array<struct<template:int,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = plain_words(value)
            rows.append((len(words), [{"template": t, "start": a, "end": b} for t, a, b in automaton.find(words)]))
        return pd.DataFrame(rows, columns=["n_words", "places"])

    return scan(text)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names or quotes, and the share of its words in such wording.

    ``base_labels`` come from the short phrases alone, ``labels`` from all templates;
    both are empty where nothing was found, and then the first and last word are null.
    """
    known = [*PHRASES, *TEMPLATES]
    docs = read_corpus(spark, base_dir, "documents")
    return licenses_of(docs, known, len(PHRASES)).drop("places")


def licenses_of(docs: DataFrame, known: Sequence[tuple[str, str]], phrases: int, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Places and labels of ``known`` (template, label) pairs, of which the first ``phrases`` are the base."""
    label = F.array(*[F.lit(name) for _, name in known])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(label, p["template"])))), ",")

    base = F.filter("places", lambda p: p["template"] < phrases)
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["end"] - 1)))))
    return (docs.select(F.col(doc_id).alias("doc_id"), find_templates(F.col(text), [t for t, _ in known]).alias("found"))
            .select("doc_id", "found.*")
            .select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                    F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
                    F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
                    labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
                    F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"), "places"))
