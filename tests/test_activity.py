"""Active users of periods and entry sessions; the ledgers are made up or the sample tables."""

import datetime as dt
import os
import random
from collections import defaultdict

import oracle
import pytest
from ledger_rows import T, expense

from spendlens.operators import activity
from spendlens.streaming import jobs


def test_new_expenses_join_the_stored_months(spark, scratch):
    rows = [(i, 1, i, T(2023, 1 + i % 3, 5), 5, i == 9) for i in range(12)]
    first, second = expense(spark, rows[:6]), expense(spark, rows[4:])
    activity.add_to_month_sketches(first, scratch + "/s")
    stored = {f for f in os.listdir(scratch + "/s")}
    activity.add_to_month_sketches(second, scratch + "/s")
    assert len(os.listdir(scratch + "/s")) == len(stored) + 1
    found = activity.active_users_by_period(spark, scratch + "/s").collect()
    assert {(r.first_month.month, r.last_month.month): r.active_users for r in found} == {
        (1, 1): 3, (2, 2): 4, (3, 3): 4, (1, 2): 7, (2, 3): 8, (1, 3): 11}


def entries(seed, n=500):
    rng, start, rows = random.Random(seed), dt.datetime(2024, 2, 27, 22), []
    for i in range(n):  # user 1 enters most; sessions run past midnight and steps of exactly 30 minutes occur
        added = start + dt.timedelta(minutes=10 * rng.randrange(1500))
        rows.append((i, 1, rng.choice([1, 1, 1, 2, 3]), added - dt.timedelta(days=rng.randrange(9)), 5, i % 7 == 0, "x", None, added))
    return rows


def brute_force(rows, gap):
    by_user, found = defaultdict(list), set()
    for r in set(rows):
        by_user[r[2]].append((r[8], r[3]))
    for user, held in by_user.items():
        session = []
        for added, bought in [*sorted(held), (dt.datetime.max, None)]:
            if session and added - session[-1][0] > dt.timedelta(minutes=gap):
                found.add((user, session[0][0], session[-1][0], len(session), min(b for _, b in session)))
                session = []
            session.append((added, bought))
    return found


@pytest.mark.parametrize("gap", [10, 30, 90])
def test_sessions_match_brute_force(spark, gap):
    rows = entries(gap)
    found = activity.entry_sessions(expense(spark, rows + rows[:60]), gap)
    assert found.columns == ["u_id", "session_start", "session_end", "entries", "oldest_purchase"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, gap)


def test_sessions_are_joined_without_hash_tables(spark):
    """Nearly every part is a session of its own, so hash tables of sessions would hold all rows of a task."""
    parts = spark.createDataFrame([(1, T(2024, 1, 1), T(2024, 1, 1), 2, T(2023, 12, 31))], activity.SESSIONS)
    plan = activity.merge_sessions(parts)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan


def test_streamed_sessions_do_not_depend_on_arrival(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED_EVERY", 2)
    rows = entries(8, 200)
    shuffled = random.Random(1).sample(rows, len(rows)) + rows[:30]
    for k in range(5):
        expense(spark, shuffled[k::5]).coalesce(1).write.mode("append").parquet(scratch + "/source")
        if k in (2, 4):  # stopped and started again in between
            found = jobs.stream_entry_sessions(spark, "unused", 30, scratch + "/out", scratch + "/source", 1)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 30)


def test_streamed_sessions_are_read_without_hash_tables(spark, scratch):
    """Reading merges what all micro-batches stored, nearly as many rows as there are expenses."""
    expense(spark, entries(3, 20)).coalesce(1).write.parquet(scratch + "/source")
    found = jobs.stream_entry_sessions(spark, "unused", 30, scratch + "/out", scratch + "/source")
    assert {tuple(r) for r in found.collect()} == brute_force(entries(3, 20), 30)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan


def test_many_entries_are_spread_over_more_tasks(spark, scratch, monkeypatch):
    """A task gets no more rows as a ledger grows, whatever the session's number of shuffle partitions (8 here)."""
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 20)
    rows = entries(5, 400)
    expense(spark, rows).coalesce(1).write.parquet(scratch + "/source")
    streamed = jobs.stream_entry_sessions(spark, "unused", 30, scratch + "/out", scratch + "/source")
    assert len([f for f in os.listdir(scratch + "/out/checkpoint/state/0") if f.isdigit()]) == 20
    stored = spark.read.parquet(scratch + "/out/sessions").count()
    assert streamed.rdd.getNumPartitions() == max(8, -(-stored // 20))
    found = activity.entry_sessions(expense(spark, rows), 30)
    assert found.rdd.getNumPartitions() == 20
    assert {tuple(r) for r in streamed.collect()} == {tuple(r) for r in found.collect()} == brute_force(rows, 30)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
