"""Sinks round-trip exactly, SQL functions agree with the DataFrame jobs, and
the main plans have the intended shape."""

import datetime as dt
import json
import os
import re

from ledger_rows import T, category, d, expense, users
from spendlens.functions.sql import register_ledger_functions
from spendlens.plans import reports
from spendlens.sources import delimited, exports


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    # Made-up rows with awkward text.
    rows = [(1, 1, 1, T(2022, 1, 1, 1, 2, 3, 4), 5, False, 'comma, "quote"\nnew line', "", T(2022, 1, 2)),
            (2, 0, 2, T(2022, 2, 28, 23, 59, 59, 999999), -1, True, "  padded  ", None, T(2022, 3, 1)),
            (3, 3, 3, T(2021, 12, 31, 15, 0), 0, False, "zażółć 😀", "   ", T(2022, 1, 1))]
    e = expense(spark, rows)
    delimited.write_expense_csv(e, os.path.join(scratch, "csv"))
    loaded = delimited.bulk_load_expense_files(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "t"))
    got = sorted(tuple(r) for r in loaded.collect())
    want = sorted(tuple(r) + (r.dateofpurchase.date().replace(day=1),) for r in e.collect())
    assert got == want
    assert sorted(f for f in os.listdir(os.path.join(scratch, "t")) if "=" in f) == [
        "purchase_month=2021-12-01", "purchase_month=2022-01-01", "purchase_month=2022-02-01"]


def test_history_export_fields(spark, scratch):
    rows = [(1, 2, 1, T(2021, 12, 31, 15, 0), 5, False, 'say "hi"', None, T(2022, 1, 1, 8, 30)),
            (2, 0, 1, T(2022, 1, 3, 9, 5, 7), 1.5, True, "x", "note", T(2022, 1, 3, 9, 5, 7, 120000)),
            (3, 2, 1, T(2022, 1, 4), 2, False, "y", "", T(2022, 1, 4, 0, 0, 0, 123456))]
    e = expense(spark, rows)
    from spendlens.operators.expenses import expense_view

    out = exports.export(exports.history_records(expense_view(e, category(spark))),
                         os.path.join(scratch, "json"))
    got = {r.id: r for r in out.collect()}
    assert got["1"].purchase_date == "2021-12-31 15:00" and got["1"].name == 'say "hi"'
    assert got["1"].added_date == "2022-01-01T08:30" and got["1"].desc == ""
    assert got["2"].added_date == "2022-01-03T09:05:07.120" and got["2"].category == ""
    assert got["3"].added_date == "2022-01-04T00:00:00.123456" and got["3"].deleted == "false"
    assert got["2"].price == "1.50" and got["2"].deleted == "true"
    files = [f for f in os.listdir(os.path.join(scratch, "json")) if f.endswith(".json")]
    lines = [json.loads(line) for f in files for line in open(os.path.join(scratch, "json", f))]
    assert len(lines) == 3 and all(len(x) == 12 for x in lines)


def test_sql_functions_agree_with_dataframe_jobs(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    register_ledger_functions(spark, base)
    as_of = dt.datetime(2024, 6, 15, 12)
    via_sql = {(r.u_id): (r.s, r.r) for r in spark.sql(
        "SELECT u_id, current_month_spend(u_id, :t) AS s, remaining_budget(user_id => u_id, as_of => :t) AS r "
        "FROM users", args={"t": as_of}).collect()}
    df = {r.u_id: (r.month_spend, r.remaining) for r in reports.remaining_budget(spark, base).collect()}
    assert via_sql == df
    per_month = spark.sql("SELECT * FROM budget_per_month()")
    assert sorted(map(tuple, per_month.collect())) == sorted(map(tuple, reports.budget_per_month(spark, base).collect()))
    one = spark.sql("SELECT * FROM month_comparison(TIMESTAMP_NTZ'2024-01-01 00:00:00', "
                    "TIMESTAMP_NTZ'2024-03-31 00:00:00', category_id => 6, user_id => 1)")
    ref = reports.monthly_comparison(spark, base, "2024-01-01 00:00:00", "2024-03-31 00:00:00", 6, 1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, ref.collect()))
    assert spark.sql("SELECT percent_change(5.00, 10.00), percent_change(1.00, 0.00)").first() == (-50.0, 0.0)


def test_comparison_plan_scans_expense_once_with_pushed_filters(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_text(reports.monthly_comparison(spark, base))
    assert plan.count("expense.parquet") == 1
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for f in ("Not(EqualTo(deleted,true))", "GreaterThanOrEqual(dateofpurchase,", "LessThan(dateofpurchase,"):
        assert f in pushed
    assert "ReadSchema: struct<ex_id:bigint,u_id:bigint,dateofpurchase:timestamp_ntz,price:decimal(18,2),deleted:boolean>" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in plan


def test_fanout_is_an_equi_join(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for df in (reports.category_fanout(spark, base), reports.monthly_comparison_compat(spark, base)):
        plan = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filtering_all_users_equals_running_for_one(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    everyone = reports.filter_expenses(spark, base).where("u_id = 1")
    one = reports.filter_expenses(spark, base, u_id=1)
    assert sorted(map(tuple, everyone.collect())) == sorted(map(tuple, one.collect()))
    assert one.count() > 0


def test_category_totals_plus_unknown_equal_selected_total(spark):
    e = expense(spark, [(1, 2, 1, T(2022, 1, 5), 3, False), (2, 0, 1, T(2022, 1, 6), 4, False),
                        (3, 99, 1, T(2022, 1, 7), 5, False), (4, 3, 1, T(2022, 1, 7), 6, True)])
    from spendlens.operators.aggregates import sum_by_category

    totals = sum_by_category(e, category(spark), start_date="2022-01-01", end_date="2022-01-31")
    assert [(r.cat_name, r.total) for r in totals.collect()] == [("Drinks", d(3))]
    with_deleted = sum_by_category(e, category(spark), include_deleted=True)
    assert sorted((r.cat_name, r.total) for r in with_deleted.collect()) == [("Drinks", d(3)), ("Pet food", d(6))]
    assert users(spark).count() == 3


def test_category_totals_shuffle_four_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = reports.sum_by_category(spark, base)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<ex_id:bigint,cat_id:int,u_id:bigint,price:decimal(18,2),deleted:boolean>" in plan
    assert "ex_name" not in plan and "description" not in plan


def test_csv_files_are_written_in_pieces(spark, scratch):
    rows = [(i, 1, 1, T(2022, 1, 1 + i), i, False, "two\nlines") for i in range(10)]
    e = expense(spark, rows).coalesce(1)
    delimited.write_expense_csv(e, os.path.join(scratch, "csv"), rows_per_file=4)
    assert len([f for f in os.listdir(os.path.join(scratch, "csv")) if f.endswith(".csv")]) == 3
    loaded = delimited.read_expense_csv(spark, os.path.join(scratch, "csv"))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, e.collect()))


def test_history_is_shuffled_once_and_exported_compressed(spark, scratch):
    from spendlens.plans.exports import expense_history_export

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history = reports.expense_history(spark, base)
    exchanges = re.findall(r"^Arguments: (\w+partitioning)\(", plan_text(history), re.M)
    assert exchanges == ["rangepartitioning"]
    listed = [(r.u_id, r.dateofpurchase, r.ex_id) for r in history.collect()]
    assert listed == sorted(set(listed))
    assert expense_history_export(spark, base, os.path.join(scratch, "json")).count() == len(listed)
    files = [f for f in os.listdir(os.path.join(scratch, "json")) if f.startswith("part-")]
    assert files and all(f.endswith(".json.gz") for f in files)


def test_tasks_are_planned_for_small_pieces_of_shuffled_rows(spark):
    """A task needs some 20 times the size of its shuffled rows, so Spark's default of 64 MB takes over a gigabyte."""
    assert spark._jsparkSession.sessionState().conf().getConfString("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
