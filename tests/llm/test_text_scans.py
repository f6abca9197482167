"""Resampling, license templates and lexical search against brute force; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from spendlens.llm import licenses, resampling, search

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# `score`, `rank`, `term` and `text_` are columns that the operators use themselves.
SCHEMA = "doc_id long, text string, score string, rank string, term string, n_words string"


def tokens(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up_documents(seed=5, n=150):
    rng = random.Random(seed)
    vocabulary = ["Ärger", "data", "ÉTÉ", "e-mail", "x" * 130, "日本", "a b", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 15, 25, 60]))) for _ in range(n)]
    texts += [None, "", " \t\n", "...", texts[0], texts[1], "data " * 30_000 + "w1", "data data data"]
    rows = [(2**60 + i, text, None, "x", "y", None) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3]]


@pytest.fixture()
def rows():
    return made_up_documents()


def test_resampling_matches_brute_force(spark, rows):
    target = ["data w1 w2", "w1 w2 w3 Ärger", None, "", "data w1 w2"]

    def features(text):
        words = tokens(text)
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % 500 for run in runs]

    source, wanted = (Counter(b for text in texts for b in features(text)) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 500) / ((source[b] + 1) * (t_all + 500)))) for b in range(500)]
    want = []
    for doc_id, text, *_ in rows:
        found = features(text)
        noise = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        want.append([doc_id, len(tokens(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None])
    order = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(order[:len(order) * 30 // 100], 1):
        row[5] = rank
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    drawn = resampling.resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=500)
    assert drawn.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, drawn.collect())) == sorted(map(key, want))


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = Counter(b for _, _, found in resampling.hashed_runs([text, "a b", text], 5000) for b in found.tolist())
    monkeypatch.setattr(resampling, "STRETCH", 64)
    assert whole == Counter(b for _, _, found in resampling.hashed_runs([text, "a b", text], 5000) for b in found.tolist())


def test_resampling_of_empty_tables_and_null_ids(spark):
    docs, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert resampling.resample_towards(docs, target).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    odd = spark.createDataFrame([(None, text), (None, text), (1, text)], "doc_id long, text string")
    assert sorted(r["rank"] for r in resampling.resample_towards(odd, target, percent=100).collect()) == [1, 2, 3]


def as_expression(template):
    """The template as a regular expression over words that each end in a blank."""
    parts = re.findall(r"[\[\]()|]|\{\d+\}|\w+", template)
    return re.compile("".join({"[": "(?:", "]": ")?", "(": "(?:", ")": ")", "|": "|"}.get(
        p, rf"(?:\w+ ){{0,{p[1:-1]}}}" if p[0] == "{" else p + " ") for p in parts))


@pytest.mark.parametrize("template", ["a b", "a b a", "a [b] c", "a (b|c d) a", "a {2} c", "a [b {1}] (c|d [a]) b", "(a|b a) [c [d]] b"])
def test_templates_match_brute_force(template):
    rng, expression = random.Random(7), as_expression(template)
    automaton = licenses.TemplateAutomaton(["never seen", template])
    for _ in range(300):
        words = rng.choices("abcd", k=rng.randrange(14))
        places = {i: [j for j in range(i + 1, len(words) + 1) if expression.fullmatch("".join(w + " " for w in words[i:j]))]
                  for i in range(len(words))}
        found = automaton.find([w.encode() for w in words])
        assert all(number == 1 and end in places[begin] for number, begin, end in found)
        # Every stretch that the template accepts ends where some match ends or runs on.
        assert all(any(begin <= i and end >= max(ends) for _, begin, end in found) for i, ends in places.items() if ends)
        if not set("[({") & set(template):
            assert [(begin, end) for _, begin, end in found] == [(i, ends[0]) for i, ends in places.items() if ends]


@pytest.mark.parametrize("template", ["[a] b c [", "[a]", "{3} a", "a (b", "a b)"])
def test_templates_without_a_mandatory_beginning_or_closed_regions_are_refused(template):
    with pytest.raises(ValueError):
        licenses.TemplateAutomaton([template])


def test_license_texts_and_phrases(spark):
    mit = """Copyright (c) 2020 Somebody. Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    rows = [
        (1, mit, 0, None, None, "", "mit"),
        (2, mit.replace("free of charge", "for a small charge"), 0, None, None, "", ""),  # mandatory wording differs
        (3, "Licensed under the MIT License. Apache License, Version 2.0; under the mit license", 3, 1, 10, "apache-2,mit", "apache-2,mit"),
        (4, "This file is CC BY-NC-SA 4.0 licensed", 1, 3, 3, "cc-by-nc", "cc-by-nc,cc-by-nc-sa"),
        (5, "released under the GNU General Public License, version 3", 0, None, None, "", "gpl-3"),
        (6, "understand the mitten license", 0, None, None, "", ""),
        (7, None, 0, None, None, "", ""), (8, "", 0, None, None, "", ""), (9, " .\n", 0, None, None, "", ""),
        (10, "word " * 50_000 + "under the MIT license", 1, 50_000, 50_000, "mit", "mit"),
        (None, "cc by nc cc by nc", 2, 0, 3, "cc-by-nc", "cc-by-nc"),
    ]
    docs = spark.createDataFrame([(r[0], r[1], "a", "b", "c", "d") for r in [*rows, rows[0]]], SCHEMA)
    known = [*licenses.PHRASES, *licenses.TEMPLATES]
    found = licenses.licenses_of(docs, known, len(licenses.PHRASES)).collect()
    key = lambda r: (r[0] or 0, *map(str, r))
    assert sorted(((r.doc_id, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found), key=key) == sorted(
        ((r[0], *r[2:]) for r in [*rows, rows[0]]), key=key)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) and r.n_words == len(tokens(dict(r2[:2] for r2 in rows)[r.doc_id]))
               for r in found)
    assert licenses.licenses_of(docs.limit(0), known, 3).collect() == []


@pytest.mark.parametrize("block_bytes", [1_000_000, 60])
def test_search_matches_brute_force(spark, rows, block_bytes):
    items = [(1, "data w1 w2 w1"), (2, "w5 W6, Ärger!"), (3, None), (4, ""), (5, "unseen"), (6, "w7"), (6, "w8"), (7, "日本 w9"), (7, "日本 w9")]
    counts = [(r[0], Counter(tokens(r[1]))) for r in rows]
    filled, words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    want = []
    for item in sorted({i for i, _ in items}):
        scores = []
        for doc_id, held in counts:
            length = 10 + 90 * held.total() * filled // words
            score = 0
            for term in {t for i, text in items if i == item for t in tokens(text)}:
                holding = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding + 1)))
                score += weight * (10**9 * held[term] // (1000 * held[term] + 8 * length)) if held[term] else 0
            if score > 0:
                scores.append((-score, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = search.search_documents(docs, spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == want


def test_search_of_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b"), (1, "c")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search.search_documents(docs, items).orderBy("rank").collect()] == [
        (None, 1, 2), (None, 2, None)]
    assert search.search_documents(docs.limit(0), items).collect() == search.search_documents(docs, items.limit(0)).collect() == []
