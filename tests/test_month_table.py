"""Ledger versions that rewrite only the months a change touches; the ledger is made up."""

import datetime as dt
import os
import random

from ledger_rows import expense, table

from spendlens.operators import changes
from spendlens.sources import monthtable


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def flags(spark, path, version=None):
    return {r.ex_id: r.deleted for r in monthtable.read(spark, path, changes.FLAGGED_LEDGER, version).collect()}


def test_untouched_months_keep_their_files(spark, scratch):
    path = scratch + "/ledger"
    rows = [(i, 1, i % 3, dt.datetime(2023, 1 + i % 6, 5), 10, False) for i in range(60)]
    changes.start_flagged_ledger(expense(spark, rows + rows[:9]), path)
    assert len(flags(spark, path)) == monthtable.read(spark, path, changes.FLAGGED_LEDGER).count() == 60
    before = files(path + "/rows")
    changes.upsert_delete_flags(table(spark, "delete_requests", [(1, 6, None), (2, 12, True), (3, 999, True)]), path, 1)
    new = files(path + "/rows") - before
    assert new and all("purchase_month=2023-01-01" in f for f in new)
    assert before <= files(path + "/rows")
    assert {i for i, deleted in flags(spark, path).items() if deleted} == {6, 12}
    assert not any(flags(spark, path, version=0).values())  # the old version can still be read
    used = {f.removeprefix("file://") for f in monthtable.read(spark, path, changes.FLAGGED_LEDGER).inputFiles()}
    assert len(used & before) == len([f for f in before if "2023-01-01" not in f])


def test_batches_in_any_order_and_twice_give_the_same_flags(spark, scratch):
    rng = random.Random(4)
    rows = [(i, 1, 1, dt.datetime(2023, 1 + i % 4, 5), 10, i % 2 == 0) for i in range(12)]
    requests = [(seq, rng.randrange(14), rng.choice([True, False, None])) for seq in range(40)]
    want = {r[0]: r[5] for r in rows}
    for _, ex_id, flag in requests:
        if ex_id in want:
            want[ex_id] = flag is not False
    batches = [requests[i::4] for i in range(4)]
    path = scratch + "/ledger"
    changes.start_flagged_ledger(expense(spark, rows), path)
    for version, k in enumerate([2, 0, 3, 0, 1], 1):
        changes.upsert_delete_flags(table(spark, "delete_requests", batches[k]), path, version)
    assert flags(spark, path) == want


def test_a_stopped_version_is_ignored_and_written_again(spark, scratch):
    path = scratch + "/ledger"
    rows = [(i, 1, 1, dt.datetime(2023, 1 + i, 5), 10, False) for i in range(3)]
    changes.start_flagged_ledger(expense(spark, rows), path)
    one = table(spark, "delete_requests", [(1, 0, True)])
    changes.upsert_delete_flags(one, path, 1)
    [attempt] = os.listdir(path + "/versions/batch_id=1")
    os.remove(f"{path}/versions/batch_id=1/{attempt}/_SUCCESS")  # as if the run had stopped just before its end
    assert flags(spark, path) == {0: False, 1: False, 2: False}
    changes.upsert_delete_flags(one, path, 1)
    assert flags(spark, path) == {0: True, 1: False, 2: False}
    changes.upsert_delete_flags(table(spark, "delete_requests", [(2, 1, True)]), path, 1)  # a replay finds version 1
    assert flags(spark, path) == {0: True, 1: False, 2: False}
