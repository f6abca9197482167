"""Benchmark passages in texts against brute-force alignment; all texts are made up for the tests."""

import random
import re
import time

import pytest

from spendlens.llm import decontamination, near_duplicates


def fewest_edits(passage, text):
    """Between the whole passage and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def edited(rng, passage, edits):
    for _ in range(edits):
        at = rng.randrange(1, len(passage) - 1)
        passage = passage[:at] + rng.choice(["", "X", "X" + passage[at]]) + passage[at + 1:]
    return passage


def words(rng, length):
    return re.sub("  +", lambda run: "e" * len(run[0]), "".join(rng.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(length)))


@pytest.mark.parametrize("lengths", [(12, 17), (17, 24), (24, 40), (40, 61)])
def test_copies_of_any_length_match_brute_force(spark, lengths):
    rng, rate, found_some = random.Random(lengths[0]), 0.06, 0
    items = [(i, "q" + words(rng, rng.randrange(*lengths) - 2) + "z") for i in range(25)]
    blocks = decontamination.passage_blocks(spark.createDataFrame(items, "item_id long, text string"), edit_rate=rate)
    for i, passage in items:
        for edits in range(3):
            text = words(rng, 30) + edited(rng, passage, edits) + words(rng, 30)
            found = {item for block in blocks for item, *_ in block.find(text)}
            text = re.sub("  +", " ", text)
            want = {k for k, p in items if fewest_edits(p.lower(), text.lower()) <= int(len(p) * rate)}
            assert found == want, (passage, text)
            found_some += i in want
    assert found_some >= 25


def test_runs_of_blanks_cost_little_and_hide_nothing(spark):
    rng = random.Random(2)
    items = [(i, f"def f{i}(x):\n" + " " * 400 + words(rng, 80) + " " * 40 + words(rng, 60)) for i in range(50)]
    [block] = decontamination.passage_blocks(spark.createDataFrame(items, "item_id long, text string"))
    block.find("warm up")
    began = time.perf_counter()
    assert block.find(" " * 10_000) == []
    assert time.perf_counter() - began < 0.5
    text = " " * 3000 + items[7][1] + "\n" * 3000
    assert [(item, edits) for item, _, _, edits in block.find(text)] == [(7, 0)]


def test_ids_stay_exact_next_to_a_null(spark):
    rows = [(2**60 + 1, "a b c d e f g"), (None, "x y z"), (2**60 + 3, "a b c d e f g")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r.id, r.component) for r in found} == {(2**60 + 1, 2**60 + 1), (None, None), (2**60 + 3, 2**60 + 1)}
