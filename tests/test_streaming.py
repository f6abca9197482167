"""Streams give the batch answer whatever the micro-batch boundaries, and a
restart over the same checkpoint resumes without losing or repeating input."""

import datetime as dt
import glob
import os
import random
import time

import pytest
from pyspark.sql import functions as F

import oracle
from ledger_rows import budget, d, expense
from spendlens.sources.batches import read_latest
from spendlens.sources.tables import read_table
from spendlens.streaming import jobs

BASE = "sf0.001"


@pytest.fixture(scope="module")
def base():
    return oracle.data_dir(BASE)


def split_into_files(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (one file per write)."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def run_in_two_goes(spark, job, base, table, order_col, scratch, **kw):
    """Feed half of the files, run; feed the rest, run again on the same checkpoint."""
    source = os.path.join(scratch, "source")
    df = read_table(spark, base, table)
    # Ordering column split: first half, then the second half.
    mid = df.agg(F.expr(f"percentile_approx({order_col}, 0.5)")).first()[0]
    split_into_files(df.where(F.col(order_col) <= mid), order_col, source, 2)
    job(spark, base, out_dir=os.path.join(scratch, "out"), source=source, max_files_per_trigger=1, **kw)
    split_into_files(df.where(F.col(order_col) > mid), order_col, source, 2)
    return job(spark, base, out_dir=os.path.join(scratch, "out"), source=source, max_files_per_trigger=1, **kw)


def test_overruns_match_brute_force_in_one_go_and_in_pieces(spark):
    rng = random.Random(9)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(600):  # user 1 has most arrivals, refunds included
        added = start + dt.timedelta(hours=rng.randrange(40 * 24))
        rows.append((i, 1, rng.choice([1, 1, 1, 2, 3]), start.replace(day=rng.randrange(1, 29)), rng.randrange(-300, 600) / 100,
                     rng.random() < 0.1, "item", None, added))
    rows.sort(key=lambda r: (r[8], r[0]))
    budgets = [(1, 90, start, 1, True), (2, 60, start, 2, True)]
    total, want = {}, {}
    for ex_id, _, user, _, price, deleted, *_ in rows:
        limit = {1: 90, 2: 60}.get(user)
        if limit and not deleted:
            total[user] = total.get(user, 0) + d(price)
            if total[user] > limit:
                want.setdefault(user, (limit, ex_id, total[user]))
    assert len(want) == 2
    answer = lambda df: {r.u_id: (r.budget, r.alert_ex_id, r.spend_at_alert) for r in df.collect()}
    assert answer(jobs.budget_overrun_alerts(expense(spark, rows + rows[:20]), budget(spark, budgets))) == want
    intervals, spent, found = jobs.budget_in_force_intervals(budget(spark, budgets)), {}, {}
    for k in range(0, 600, 150):
        piece = jobs._arrivals(expense(spark, rows[k:k + 150]))
        before = spark.createDataFrame([(u, start.date(), s, u in found) for u, s in spent.items()], jobs.SPENT)
        found |= answer(jobs.first_overruns(piece, intervals, before))
        for r in piece.groupBy("u_id").agg(F.sum("price").alias("s")).collect():
            spent[r.u_id] = spent.get(r.u_id, 0) + r.s
    assert found == want


def test_alerts_stopped_between_alert_and_total_come_once(spark, scratch):
    start = dt.datetime(2024, 3, 1)
    ledger, source = scratch + "/ledger", scratch + "/source"
    budget(spark, [(1, 10, start, 1, True)]).write.parquet(ledger + "/budget.parquet")
    expense(spark, [(1, 1, 1, start, 6, False), (2, 1, 1, start, 5, False)]).coalesce(1).write.parquet(source)
    run = lambda: jobs.stream_budget_overrun_alerts(spark, ledger, scratch + "/out", source, 1).collect()
    [alert] = run()
    assert alert.alert_ex_id == 2
    # As if the run had stopped before it wrote the totals: their success marker and the stream's commit are gone.
    for pattern in ("totals/batch_id=0/*/_SUCCESS", "checkpoint/commits/0", "checkpoint/commits/.0.crc"):
        os.remove(glob.glob(f"{scratch}/out/{pattern}")[0])
    expense(spark, [(3, 1, 1, start, 50, False)]).coalesce(1).write.mode("append").parquet(source)
    assert run() == [alert]
    spent = read_latest(spark, scratch + "/out/totals", jobs.SPENT, jobs.USER_MONTH, ["spent", "alerted"]).collect()
    assert [(r.spent, r.alerted) for r in spent] == [(61, True)]


def test_replayed_micro_batch_is_written_once(spark, scratch):
    from spendlens.sources.batches import read_batches, write_batch
    from pyspark.sql import types as T

    df = spark.range(5).select(F.col("id").alias("x"))
    path = os.path.join(scratch, "sink")
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    write_batch(df.where("x > 2"), path, 1)
    back = read_batches(spark, path, T.StructType([T.StructField("x", T.LongType())]))
    assert sorted((r.batch_id, r.x) for r in back.collect()) == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 3), (1, 4)]


def test_changelog_snapshot_keeps_newest_values(spark, scratch):
    from pyspark.sql import types as T
    from spendlens.sources.batches import compact_changelog, read_latest, write_batch

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    path = os.path.join(scratch, "log")
    for b in range(4):
        write_batch(spark.createDataFrame([(b % 2, b), (9, 100 + b)], schema), path, b)
    compact_changelog(spark, path, schema, ["k"], ["v"], every=3)
    write_batch(spark.createDataFrame([(0, 50)], schema), path, 4)
    assert os.path.isdir(os.path.join(path + "_snapshot", "batch_id=3"))
    got = sorted((r.k, r.v) for r in read_latest(spark, path, schema, ["k"], ["v"]).collect())
    assert got == [(0, 50), (1, 3), (9, 103)]


def test_a_replay_ignores_what_a_broken_attempt_left(spark, scratch):
    from pyspark.sql.types import LongType, StructField, StructType

    from spendlens.sources.batches import read_batches, write_batch
    schema = StructType([StructField("x", LongType())])
    rows, path = spark.range(5).select(F.col("id").alias("x")), scratch + "/table"
    broken = path + "/batch_id=0/attempt=broken"
    rows.limit(2).write.parquet(broken)
    os.remove(broken + "/_SUCCESS")
    assert read_batches(spark, path, schema).count() == 0
    write_batch(rows, path, 0)
    assert sorted(r.x for r in read_batches(spark, path, schema).collect()) == [0, 1, 2, 3, 4]
