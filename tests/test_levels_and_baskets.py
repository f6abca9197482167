"""Spending levels and category sets against brute force; the ledgers are made up."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from ledger_rows import T, category, expense
from pyspark.sql import functions as F

from spendlens.operators import baskets, levels
from spendlens.operators.expenses import live_only


def cheapest_split(totals, shortest, penalty):
    steps = [abs(a - b) for a, b in zip(totals, totals[1:], strict=False) if a != b]
    noise = median(steps) if steps else 0

    def splits(start):
        yield []
        for at in range(start + shortest, len(totals) - shortest + 1):
            for rest in splits(at):
                yield [at, *rest]

    def cost(cuts):
        parts = [totals[a:b] for a, b in zip([0, *cuts], [*cuts, len(totals)], strict=True)]
        return sum(sum(abs(x - median(p)) for x in p) for p in parts) + penalty * noise * len(parts)

    return min(splits(0), key=lambda cuts: (cost(cuts), len(cuts), cuts))


@pytest.mark.parametrize("high", [3, 40, 10_000])
def test_splits_match_brute_force(high):
    rng = random.Random(high)
    found = 0
    for _ in range(150):
        totals = [rng.randrange(high) + high * (i > 7) * rng.randrange(4) for i in range(rng.randrange(1, 19))]
        want = cheapest_split(totals, 3, 2) if len(totals) >= 6 else []
        assert levels.split_into_levels(totals, 3, 2) == want
        found += bool(want)
    assert found > 20


def test_planted_shift_is_found_and_seasons_are_not(spark):
    rows = []
    for m in range(48):
        when = dt.datetime(2019 + m // 12, m % 12 + 1, 3)
        rows.append((3 * m, 1, 1, when, (100 if m < 30 else 250) + m % 3, False))  # moves up in July 2021
        rows.append((3 * m + 1, 1, 2, when, 100 + 80 * (m % 12 in (10, 11)) + m % 5, False))  # two dear months every winter
        rows.append((3 * m + 2, 1, 3, when, 900 if m > 20 else 5, m > 20))  # the dear ones are deleted
    rows += [(900, 1, 4, T(2019, 1, 1), 5, False), (901, 1, 4, T(2020, 11, 1), 900, False)]  # 23 months
    changes = levels.spending_level_changes(expense(spark, rows + rows[:40])).collect()
    assert [(r.u_id, r.month_start, r.level_before, r.level_after) for r in changes] == [(1, dt.date(2021, 7, 1), 101.0, 251.0)]


def test_category_sets_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 2, 2, 3, 5, 7, 0, 999]), rng.randrange(12), T(2023, rng.randrange(1, 9), rng.randrange(1, 28)), 5, rng.random() < 0.1)
            for i in range(500)]
    df, known = expense(spark, rows + rows[:80]), category(spark)
    held = defaultdict(set)
    for _, cat, user, when, _, deleted in rows:
        if not deleted and cat not in (0, 999):
            held[user, when.month].add(cat)
    n = len(held)
    count = lambda items: sum(set(items) <= basket for basket in held.values())
    for min_share in (count((1, 2)) / n, 0.3, 1):
        want = {}
        for size in range(2, 6):
            for items in combinations((1, 2, 3, 5, 7), size):
                if count(items) >= min_share * n:
                    chance = np.prod([count([c]) / n for c in items])
                    want[items] = (count(items), count(items) / n, pytest.approx(count(items) / n / chance))
        found = baskets.categories_bought_together(df, known, min_share).collect()
        assert {tuple(r.categories): (r.baskets, r.share, r.lift) for r in found} == want
    assert baskets.categories_bought_together(live_only(df).where(F.lit(False)), known).collect() == []
