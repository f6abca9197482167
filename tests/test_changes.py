"""Validation, ingest, serial ids and batch changes."""

import os

from pyspark.sql import functions as F

from ledger_rows import T, budget, colors, d, expense, table, users
from spendlens.operators import changes, ingest
from spendlens.operators.serial import with_rank


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_validation_reasons_in_order(spark):
    # Made-up form posts, several deliberately malformed.
    subs = table(spark, "submissions", [
        (1, "1", "Tea", "12.345", "2022-02-10T10:00", "3", ""),
        (2, "1", "  ", "1", "2022-02-10T10:00", "3", None),
        (3, "1", "Tea", "12,50", "2022-02-10T10:00", "3", None),
        (4, "1", "Tea", "5", "2022-02-31T10:00", "3", None),
        (5, "1", "Tea", "5", "2022-02-10T10:00", "x", None),
        (6, "7", "Tea", "5", "2022-02-10T10:00", "3", None),
        (7, " 1", "Tea", "5", "2022-02-10T10:00", "3", None),
        (8, "+2", " Tea ", "-5", "2022-02-10T10:00", "-4", "note"),
        (9, "1", "Tea", "1e3", "2022-02-10 10:00", "3", None),
        (10, "3", "Tea", " 5", "2022-02-10T10:00", "3", None),
        (11, None, None, None, None, None, None),
        (12, "1", "Tea", "5", "2022-02-10T24:00", "3", None),
        (14, "1", "Tea", ".5", "2022-02-10T10:00", "3", None),
        (13, "1", "Tea", "1e3", "2022-02-10T23:59", "99999999999", None),
    ])
    v = ingest.validate_expense_submissions(subs, users(spark))
    got = {r.seq: r for r in v.collect()}
    assert [got[i].reason for i in range(1, 15)] == [
        None, "empty_name", "bad_amount", "bad_date", "bad_category", "unknown_user", "unknown_user",
        None, "bad_date", "bad_amount", "unknown_user", "bad_date", "bad_category", "bad_amount"]
    assert got[1].price == d("12.35") and got[1].description is None and got[1].cat_id == 3
    assert got[8].ex_name == " Tea " and got[8].price == d(-5) and got[8].cat_id == -4
    assert got[8].dateofpurchase == T(2022, 2, 10, 10, 0) and got[8].u_id == 2
    assert got[2].u_id is None and got[2].accepted is False


def test_ranks_are_consecutive_in_order_at_any_size(spark, scratch):
    df = spark.range(0, 90000, 3).select(F.col("id").alias("seq"), F.concat(F.lit("name "), "id").alias("name")).repartition(7)
    with_rank(df, "seq").write.parquet(scratch + "/ranked")
    got = sorted((r.seq, r["rank"]) for r in spark.read.parquet(scratch + "/ranked").collect())
    assert got == [(s, i + 1) for i, s in enumerate(range(0, 90000, 3))]
    assert with_rank(df.limit(0), "seq").count() == 0


def test_logins_name_the_right_new_users(spark):
    # Signups made up for the test.
    signups = spark.range(20000).select(
        F.col("id").alias("seq"), F.lit("User").alias("u_role"), F.concat("id", F.lit("@new.example")).alias("u_primaryemail"),
        F.lit("A").alias("u_firstname"), F.lit("B").alias("u_lastname"), F.lit(1).alias("col_id")).repartition(9)
    new, _ = changes.register_signups(signups, users(spark), table(spark, "userlogin", []), colors(spark), "2024-01-01 00:00:00",
                                      keep_seq=True)
    logins = changes.append_logins(table(spark, "userlogin", []), new)
    top = users(spark).agg(F.max("u_id")).first()[0]
    assert logins.where(F.concat(F.col("u_id") - top - 1, F.lit("@new.example")) == F.col("u_email")).count() == 20000


def test_line_breaks_and_blank_names_are_rejected(spark):
    # Form posts made up for the test: one field each ends in a line break; the last name is non-breaking spaces.
    good = ["1", "Tea", "5", "2022-02-10T10:00", "3", None]
    posts = [(i + 1, *[v + "\n" if i == k else v for k, v in enumerate(good)]) for i in (0, 2, 3, 4)]
    posts.append((9, "1", "\u00a0\u00a0", *good[2:]))
    v = ingest.validate_expense_submissions(table(spark, "submissions", posts), users(spark))
    assert {r.seq: r.reason for r in v.collect()} == {
        1: "unknown_user", 3: "bad_amount", 4: "bad_date", 5: "bad_category", 9: "empty_name"}


def test_delete_requests_latest_seq_wins(spark):
    e = expense(spark, [(1, 1, 1, T(2022, 1, 1), 1, False), (2, 1, 1, T(2022, 1, 1), 1, True),
                        (3, 1, 1, T(2022, 1, 1), 1, False)])
    req = table(spark, "delete_requests", [(5, 1, True), (9, 1, False), (7, 2, None), (8, 3, None),
                                           (10, 3, False), (11, 42, True)])
    ledger, unknown = changes.apply_delete_requests(e, req)
    assert rows(ledger, "ex_id", "deleted") == [(1, False), (2, True), (3, False)]
    assert unknown.count() == 1
    again, _ = changes.apply_delete_requests(ledger, req)
    assert rows(again, *again.columns) == rows(ledger, *ledger.columns)


def test_budget_requests_version_by_month(spark):
    b = budget(spark, [(1, 100, T(2022, 5, 1), 1, True), (2, 90, T(2021, 5, 1), 1, True),
                       (3, 80, T(2022, 6, 1), 1, True)])
    req = table(spark, "budget_requests", [(1, 1, d(10), T(2022, 5, 3)), (2, 1, d(20), T(2022, 5, 9)),
                                           (3, 77, d(1), T(2022, 5, 9))])
    new, rejected = changes.apply_budget_requests(b, req, users(spark))
    assert rows(new, "b_id", "b_amount", "b_starting_date", "b_active") == [
        (1, d(100), T(2022, 5, 1), False), (2, d(90), T(2021, 5, 1), True), (3, d(80), T(2022, 6, 1), True),
        (4, d(10), T(2022, 5, 1), False), (5, d(20), T(2022, 5, 1), True)]
    assert rows(rejected, "seq", "reason") == [(3, "unknown_user")]
    compat, _ = changes.apply_budget_requests(b, req, users(spark), compat=True)
    assert rows(compat, "b_id", "b_active")[1] == (2, False)


def test_theme_requests_accept_existing_themes_only(spark):
    req = table(spark, "theme_requests", [(1, 1, 2), (2, 1, 42), (3, 2, 1), (4, 2, 2), (5, 9, 1)])
    updated, rejected = changes.apply_theme_requests(users(spark), colors(spark), req)
    assert rows(updated, "u_id", "col_id") == [(1, 2), (2, 2), (3, 9)]
    assert rows(rejected, "seq", "reason") == [(2, "unknown_theme"), (5, "unknown_user")]


def test_delete_then_restore_changes_nothing(spark):
    e = expense(spark, [(1, 1, 1, T(2022, 1, 1), 1, False), (2, 1, 1, T(2022, 1, 2), 2, True)])
    req = table(spark, "delete_requests", [(1, 1, None), (2, 1, False), (3, 2, False), (4, 2, True)])
    ledger, _ = changes.apply_delete_requests(e, req)
    assert rows(ledger, *ledger.columns) == rows(e, *e.columns)


def test_budget_requests_leave_one_active_version_per_touched_month(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from spendlens.sources.tables import read_table

    t = {n: read_table(spark, base, n) for n in ("budget", "budget_requests", "users")}
    new, _ = changes.apply_budget_requests(t["budget"], t["budget_requests"], t["users"])
    applied = t["budget_requests"].join(t["users"].select("u_id"), "u_id", "left_semi")
    touched = applied.select("u_id", F.trunc("changed_at", "month").alias("m")).distinct()
    active = (new.where("b_active").select("u_id", F.trunc("b_starting_date", "month").alias("m"), "b_id")
              .join(touched, ["u_id", "m"]).groupBy("u_id", "m").count())
    assert active.count() == touched.count() > 0
    assert active.where("count != 1").count() == 0
    last = applied.groupBy("u_id", F.trunc("changed_at", "month").alias("m")).agg(F.max("seq").alias("s"))
    assert new.count() == t["budget"].count() + applied.count()
    assert last.count() == touched.count()


def test_double_submissions_form_chains_and_a_cleaned_ledger_has_none(spark):
    # Made-up form posts of one purchase: two quick chains, a deleted row and one at another price.
    at, day = (lambda s: T(2024, 1, 2, 9, s // 60, s % 60)), T(2024, 1, 2)
    rows = [(i, 1, 1, day, price, gone, "tea", None, at(s)) for i, s, price, gone in
            [(1, 0, 5, False), (2, 60, 5, False), (3, 110, 5, False), (4, 171, 5, False), (5, 172, 5, False),
             (6, 1, 5, True), (7, 1, 6, False)]]
    ledger = expense(spark, rows + rows[:2])
    doubles = changes.double_submissions(ledger)
    assert sorted((r.ex_id, r.original_ex_id) for r in doubles.collect()) == [(2, 1), (3, 1), (5, 4)]
    cleaned = changes.delete_doubles(ledger, doubles)
    assert sorted(r.ex_id for r in cleaned.where("deleted").collect()) == [2, 3, 5, 6] and cleaned.count() == 7
    assert changes.double_submissions(cleaned).isEmpty()
