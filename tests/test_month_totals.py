"""Stored month totals after changes in any order, with repeats and stops; ledger and forms are made up."""

import os
import random
from collections import defaultdict

import oracle
import pytest
from ledger_rows import T, d, expense, table

from spendlens.operators import monthtotals

ACCEPTED = "seq long, u_id long, dateofpurchase timestamp_ntz, price decimal(18,2)"


def answer(df):
    return {(r.u_id, r.month_start): (r.expenses, r.total) for r in df.collect()}


def test_batches_in_any_order_equal_the_changed_ledger(spark, scratch):
    rng = random.Random(12)
    rows = [(i, 1, rng.choice([1, 1, 2]), T(2023, rng.randrange(1, 4), 7), rng.randrange(-100, 900) / 100, rng.random() < 0.3)
            for i in range(40)]
    requests = [(seq, rng.randrange(45), rng.choice([True, False, None])) for seq in range(60)]
    added = [(seq, rng.choice([2, 3]), T(2023, rng.randrange(3, 6), 9), d(seq)) for seq in range(1, 13)]
    deleted = {r[0]: r[5] for r in rows}
    for _, ex_id, flag in requests:
        if ex_id in deleted:
            deleted[ex_id] = flag is not False
    want = defaultdict(lambda: [0, 0])
    for user, when, price in [(r[2], r[3], d(r[4])) for r in rows if not deleted[r[0]]] + [r[1:] for r in added]:
        want[user, when.date().replace(day=1)][0] += 1
        want[user, when.date().replace(day=1)][1] += price
    ledger, path = expense(spark, rows + rows[:5]), scratch + "/totals"
    monthtotals.start_totals(ledger, path)
    for k in (3, 0, 2, 0, 1):  # one batch comes twice
        monthtotals.take_in(ledger, table(spark, "delete_requests", requests[k::4]), spark.createDataFrame(added[k::4], ACCEPTED), path)
    assert answer(monthtotals.month_totals(spark, path)) == {k: tuple(v) for k, v in want.items()}


def test_a_run_after_a_stop_completes_the_totals(spark, scratch):
    ledger, path = expense(spark, [(1, 1, 1, T(2023, 1, 7), 5, False), (2, 1, 2, T(2023, 1, 7), 6, False)]), scratch + "/totals"
    none = spark.createDataFrame([], ACCEPTED)
    monthtotals.start_totals(ledger, path)
    monthtotals.take_in(ledger, table(spark, "delete_requests", [(1, 1, True)]), none, path)
    touched = spark.read.parquet(path + "/totals/batch_id=1")
    assert [(r.u_id, r.expenses) for r in touched.collect()] == [(1, 0)]
    [attempt] = os.listdir(path + "/totals/batch_id=1")
    os.remove(f"{path}/totals/batch_id=1/{attempt}/_SUCCESS")  # as if the run had stopped before the totals
    monthtotals.take_in(ledger, table(spark, "delete_requests", []), none, path)
    assert [r.u_id for r in monthtotals.month_totals(spark, path).collect()] == [2]
