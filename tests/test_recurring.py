"""Recurring items against brute force; the ledger is made up."""

import datetime as dt
import random
from collections import defaultdict

from ledger_rows import d, expense

from spendlens.operators import recurring


def test_runs_match_brute_force(spark):
    rng, rows, ex_id = random.Random(3), [], 0
    for user, n in ((1, 900), (2, 120), (3, 60)):  # user 1 holds most rows
        for _ in range(n):
            ex_id += 1
            name = rng.choice(["Rent", " rent", "RENT\t", "Phone", "Gym ", " ", "", "Coffee"])
            when = dt.datetime(rng.choice([2020, 2021, 2022]), rng.choice([1, 2, 3, 4, 6, 9, 10, 11, 12]), rng.randrange(1, 29))
            rows.append((ex_id, 1, user, when, rng.randrange(1, 900) / 100, rng.random() < 0.1, name))
    rows += rows[:50]
    months = defaultdict(lambda: [0, 0])
    for _, _, user, when, price, deleted, name in set(rows):
        if not deleted and name.strip():
            held = months[user, name.strip().lower(), 12 * when.year + when.month - 1]
            held[0] += 1
            held[1] += d(price)
    want = set()
    for user, name, first in months:
        if (user, name, first - 1) not in months:
            run = [first]
            while (user, name, run[-1] + 1) in months:
                run.append(run[-1] + 1)
            if len(run) >= 3:
                held = [months[user, name, m] for m in run]
                day = lambda m: dt.date(m // 12, m % 12 + 1, 1)
                want.add((user, name, day(run[0]), day(run[-1]), len(run), sum(n for n, _ in held), sum(p for _, p in held)))
    found = recurring.recurring_expenses(expense(spark, rows))
    assert found.columns == ["u_id", "name", "first_month", "last_month", "months", "payments", "total"]
    assert {tuple(r) for r in found.collect()} == want
    assert any(a.year < b.year for _, _, a, b, *_ in want)
    assert len({(u, n) for u, n, *_ in want}) < len(want)  # some items have several runs


def test_a_longer_minimum_keeps_the_longer_runs(spark):
    rows = [(m, 1, 1, dt.datetime(2020 + m // 12, m % 12 + 1, 31 if m == 11 else 1), 5, False, "Rent") for m in range(10, 14)]
    assert [r.months for r in recurring.recurring_expenses(expense(spark, rows), 4).collect()] == [4]
    assert recurring.recurring_expenses(expense(spark, rows), 5).collect() == []
