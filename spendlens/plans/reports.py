"""Read-only report jobs over a folder of ledger tables.

Every function takes ``(spark, base_dir)`` and optional parameters and returns
a lazy DataFrame; the caller decides whether to collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import (activity, aggregates, analytics, baskets, budgets, categories, expenses,
                                 history, ingest, levels, recurring, timeseries, users)
from spendlens.plans import defaults as D
from spendlens.sources.tables import Ledger, read_table
from spendlens.streaming import jobs as stream_jobs


# --- series ---------------------------------------------------------------

def monthly_comparison(spark: SparkSession, base_dir: str, start=D.START, end=D.END,
                       category_id=None, u_id=None, ledger_path=None) -> DataFrame:
    """Each user's monthly live spending and percent change from the first month."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.monthly_comparison(t.users, t.expense, t.category, start, end,
                                         category_id=category_id, u_id=u_id, already_unique=t.unique)


def monthly_comparison_compat(spark: SparkSession, base_dir: str, start=D.START, end=D.END,
                              category_id=None, u_id=None, ledger_path=None) -> DataFrame:
    """The month comparison with the legacy fan-out counting and closed month ends."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.monthly_comparison(t.users, t.expense, t.category, start, end,
                                         category_id=category_id, u_id=u_id, compat=True, already_unique=t.unique)


def monthly_spend(spark: SparkSession, base_dir: str, start=D.START, end=D.END,
                  category_id=None, ledger_path=None) -> DataFrame:
    """Live spending per user and purchase month within the range (optionally one category and
    its direct children); months without spending are absent."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.monthly_spend(t.expense, t.category, start, end, category_id, already_unique=t.unique)


def baseline_spend(spark: SparkSession, base_dir: str, start=D.START, category_id=None,
                   ledger_path=None) -> DataFrame:
    """Each user's live spending from ``start`` to the end of start's month: the comparison's
    baseline, 0 when none."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.baseline_spend(t.users, t.expense, t.category, start, category_id, already_unique=t.unique)


def month_spine(spark: SparkSession, base_dir: str, start=D.START, end=D.END) -> DataFrame:
    """Every calendar month of the range for every user, as padded text and as numbers."""
    return timeseries.month_spine(read_table(spark, base_dir, "users"), start, end)


def monthly_gap_fill(spark: SparkSession, base_dir: str, start=D.START, end=D.END,
                     category_id=None, ledger_path=None) -> DataFrame:
    """Monthly live spending for every user and every month of the range, 0 for months without
    spending."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.monthly_gap_fill(t.users, t.expense, t.category, start, end, category_id, already_unique=t.unique)


def category_monthly_comparison(spark: SparkSession, base_dir: str, start=D.START,
                                end=D.END, ledger_path=None) -> DataFrame:
    """The month comparison for every root category at once: spending under each root and its
    change from the first month."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.category_monthly_comparison(t.users, t.expense, t.category, start, end, already_unique=t.unique)


def root_category_monthly_spend(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """Live spending per user, month and parent-level category, children folded into their
    direct parent."""
    t = Ledger(spark, base_dir, ledger_path)
    return timeseries.root_category_monthly_spend(t.expense, t.category, already_unique=t.unique)


# --- history --------------------------------------------------------------

def filter_expenses(spark: SparkSession, base_dir: str, u_id=None, category_id=None,
                    start_date=None, end_date=None,
                    include_deleted: bool = False, ledger_path=None) -> DataFrame:
    """The history page's selection for all users (or one): category with direct children,
    purchase days (end day whole) and deleted state, with category name and parent."""
    t = Ledger(spark, base_dir, ledger_path)
    return expenses.filter_expenses(t.expense, t.category, u_id=u_id, category_id=category_id,
                                    start_date=start_date, end_date=end_date,
                                    include_deleted=include_deleted, already_unique=t.unique)


def filter_by_category(spark: SparkSession, base_dir: str,
                       category_id=D.HISTORY_CATEGORY_ID) -> DataFrame:
    """Distinct expenses filed under a category or directly under one of its children, deleted
    ones included."""
    t = Ledger(spark, base_dir)
    return expenses.filter_by_category(t.expense, t.category, category_id)


def filter_by_date_range(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Distinct expenses purchased between two ``dd.MM.yyyy`` days, the end day counted whole."""
    return expenses.filter_by_date_range(read_table(spark, base_dir, "expense"), start, end)


def live_expenses(spark: SparkSession, base_dir: str, include_deleted: bool = False) -> DataFrame:
    """Distinct expenses without the soft-deleted ones (or all, with ``include_deleted``)."""
    return expenses.live_expenses(read_table(spark, base_dir, "expense"), include_deleted)


def expenses_in_named_period(spark: SparkSession, base_dir: str, as_of=D.AS_OF) -> DataFrame:
    """Live expenses under each named period of the history page (today, last 7 and 30 days,
    this and last month)."""
    return expenses.expenses_in_named_period(read_table(spark, base_dir, "expense"), as_of)


def expense_view(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """Every distinct expense with its category name and parent category id."""
    t = Ledger(spark, base_dir, ledger_path)
    return expenses.expense_view(t.expense, t.category, already_unique=t.unique)


def expense_history(spark: SparkSession, base_dir: str, u_id=None, category_id=None,
                    start_date=None, end_date=None,
                    include_deleted: bool = False, compat_end: bool = False,
                    ledger_path=None) -> DataFrame:
    """The history listing ordered by user, purchase time and id.

    The ordering is a global sort: Spark range-partitions on the sort key
    (sampled boundaries), so a user owning many rows is split across tasks
    by purchase time instead of landing in one.
    """
    rows = history_rows(spark, base_dir, u_id=u_id, category_id=category_id,
                        start_date=start_date, end_date=end_date,
                        include_deleted=include_deleted, compat_end=compat_end,
                        ledger_path=ledger_path)
    return history_columns(rows)


def history_rows(spark: SparkSession, base_dir: str, u_id=None, category_id=None,
                 start_date=None, end_date=None,
                 include_deleted: bool = False, compat_end: bool = False, ledger_path=None) -> DataFrame:
    """Full expense-view rows of the history selection, in listing order.

    Rows are dealt out in that order before repeats are dropped: copies come
    together, and one shuffle serves both.
    """
    t = Ledger(spark, base_dir, ledger_path)
    order = ["u_id", "dateofpurchase", "ex_id"]
    rows = expenses.filter_expenses(t.expense.repartitionByRange(*order), t.category, u_id=u_id, category_id=category_id,
                                    start_date=start_date, end_date=end_date,
                                    include_deleted=include_deleted, compat_end=compat_end, already_unique=t.unique)
    return rows.orderBy(*order)


def history_columns(rows: DataFrame) -> DataFrame:
    """The columns of the history listing, in listing order."""
    return rows.select("u_id", "dateofpurchase", "ex_id", "ex_name", "cat_id", "cat_name",
                       "price", "description", "deleted")


def expense_history_compat(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """History with the legacy end rule: the end day means its first instant."""
    return expense_history(spark, base_dir, compat_end=True, **params)


def sum_by_category(spark: SparkSession, base_dir: str, u_id=None, category_id=None,
                    start_date=None, end_date=None,
                    include_deleted: bool = False, ledger_path=None) -> DataFrame:
    """Spending per user and category name over the history selection, for the pie chart."""
    t = Ledger(spark, base_dir, ledger_path)
    return aggregates.sum_by_category(t.expense, t.category, u_id=u_id, category_id=category_id,
                                      start_date=start_date, end_date=end_date,
                                      include_deleted=include_deleted, already_unique=t.unique)


def period_totals_by_category(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                              ledger_path=None) -> DataFrame:
    """Category-name totals for each named period of the history page, for every user."""
    t = Ledger(spark, base_dir, ledger_path)
    return aggregates.period_totals_by_category(t.expense, t.category, as_of, already_unique=t.unique)


def current_month_spend(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                        ledger_path=None) -> DataFrame:
    """Each user's live spending in the whole calendar month containing ``as_of``."""
    t = Ledger(spark, base_dir, ledger_path)
    return aggregates.current_month_spend(t.users, t.expense, as_of, already_unique=t.unique)


def current_month_spend_compat(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                               ledger_path=None) -> DataFrame:
    """Current-month spending with the legacy closed range, which also counts the next month's
    first instant."""
    t = Ledger(spark, base_dir, ledger_path)
    return aggregates.current_month_spend(t.users, t.expense, as_of, closed_end=True, already_unique=t.unique)


# --- categories -----------------------------------------------------------

def top_level_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories without a parent."""
    return categories.top_level_categories(read_table(spark, base_dir, "category"))


def subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The direct children of every category."""
    return categories.subcategories(read_table(spark, base_dir, "category"))


def category_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-level category menu: each root that has children, with its direct children."""
    return categories.category_tree(read_table(spark, base_dir, "category"))


def category_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each expense paired with its own category and every child of it, as the legacy comparison
    join counted."""
    t = Ledger(spark, base_dir)
    return categories.category_fanout(t.expense, t.category)


def category_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ancestor-descendant pair of the category hierarchy at any depth."""
    return categories.category_closure(read_table(spark, base_dir, "category"))


def category_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories whose parent chain loops or points at a missing parent."""
    return categories.category_cycles(read_table(spark, base_dir, "category"))


def category_rollup_totals(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """Live spending per user and category, including all descendants at any depth."""
    t = Ledger(spark, base_dir, ledger_path)
    return categories.category_rollup_totals(t.expense, t.category, already_unique=t.unique)


# --- budgets --------------------------------------------------------------

def current_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current monthly budget: the active version with the latest start."""
    return budgets.current_budget(read_table(spark, base_dir, "budget"))


def budget_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last month with an active budget version, per user."""
    return budgets.budget_span(read_table(spark, base_dir, "budget"))


def budget_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The budget in force in each month of each user's budget span."""
    return budgets.budget_per_month(read_table(spark, base_dir, "budget"))


def budget_vs_actual_by_month(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """Budget in force next to live spending and the amount left, for every month of each user's
    budget span."""
    t = Ledger(spark, base_dir, ledger_path)
    return budgets.budget_vs_actual_by_month(t.budget, t.expense, already_unique=t.unique)


def remaining_budget(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                     ledger_path=None) -> DataFrame:
    """Current budget minus this month's live spending, NULL without a budget, for every user."""
    t = Ledger(spark, base_dir, ledger_path)
    return budgets.remaining_budget(t.users, t.budget, t.expense, as_of, already_unique=t.unique)


def over_budget_users(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                      ledger_path=None) -> DataFrame:
    """Users whose live spending this month already exceeds their current budget."""
    t = Ledger(spark, base_dir, ledger_path)
    return budgets.over_budget_users(t.users, t.budget, t.expense, as_of, already_unique=t.unique)


def conflicting_active_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-months with more than one active budget version, and the version that wins."""
    return budgets.conflicting_active_budgets(read_table(spark, base_dir, "budget"))


# --- users ----------------------------------------------------------------

def user_profiles_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's display name, primary email and role."""
    return users.user_profiles_by_id(read_table(spark, base_dir, "users"))


def users_by_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing users whose primary email exactly equals one of the signup batch's emails."""
    t = Ledger(spark, base_dir)
    return users.users_by_email(users.lookup_emails(t.signups), t.users)


def resolve_login_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user id holding each of the signup batch's emails as a login."""
    t = Ledger(spark, base_dir)
    return users.resolve_login_emails(users.lookup_emails(t.signups), t.userlogin)


def shared_login_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login emails that several different users can sign in with."""
    return users.shared_login_emails(read_table(spark, base_dir, "userlogin"))


def user_theme(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stylesheet every user's pages render with, falling back to the default theme."""
    t = Ledger(spark, base_dir)
    return users.user_theme(t.users, t.colors)


def theme_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """All colour themes a user can choose."""
    return users.theme_catalog(read_table(spark, base_dir, "colors"))


def user_display_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The display name each signup will be stored with."""
    return users.user_display_name(read_table(spark, base_dir, "signups"))


def known_user_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions marked by whether their user id text names an existing user."""
    t = Ledger(spark, base_dir)
    return users.known_user_submissions(t.expense_submissions, t.users)


def dashboard_summary(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                      ledger_path=None) -> DataFrame:
    """The home-page summary for every user: name, current budget, this month's spending and
    theme."""
    t = Ledger(spark, base_dir, ledger_path)
    return users.dashboard_summary(t.users, t.budget, t.expense, t.colors, as_of, already_unique=t.unique)


def typed_expense_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole expense table with its declared schema, repeats included."""
    return read_table(spark, base_dir, "expense")


# --- analytics ------------------------------------------------------------

def approx_active_spenders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct users with live spending per month (HyperLogLog++, 1%
    standard error)."""
    return analytics.approx_active_spenders_by_month(read_table(spark, base_dir, "expense"))


def approx_price_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of live prices per category."""
    return analytics.approx_price_quantiles_by_category(read_table(spark, base_dir, "expense"))


def top_expense_names(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each user's most frequent purchases by normalised name."""
    return analytics.top_expense_names(read_table(spark, base_dir, "expense"), k)


def suggest_expense_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested categories for the accepted submissions of the batch."""
    t = Ledger(spark, base_dir)
    accepted = ingest.validate_expense_submissions(t.expense_submissions, t.users).where("accepted")
    return analytics.suggest_expense_category(t.expense, t.category, accepted)


def category_suggestion_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the category suggestions and of the exact-name baseline."""
    t = Ledger(spark, base_dir)
    return analytics.holdout_accuracy(t.expense, t.category)


def forecast_next_month_spend(spark: SparkSession, base_dir: str, as_of=D.AS_OF) -> DataFrame:
    """Forecast of each active user's live spending for the month after ``as_of``."""
    return analytics.forecast_next_month_spend(read_table(spark, base_dir, "expense"), as_of)


def unusual_expense_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live expenses priced far above what the user usually pays in that category."""
    return analytics.unusual_expense_flags(read_table(spark, base_dir, "expense"))


def budget_overrun_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the streaming overrun alerts: per user and month, the
    expense (in entry order) whose running live total first exceeded the
    budget in force, computed over the whole table at once."""
    t = Ledger(spark, base_dir)
    return stream_jobs.budget_overrun_alerts(t.expense, t.budget)


def forecast_backtest(spark: SparkSession, base_dir: str, as_of=D.BACKTEST_AS_OF,
                      ledger_path=None) -> DataFrame:
    """Forecasts made at ``as_of`` next to the live spending of the month that followed."""
    t = Ledger(spark, base_dir, ledger_path)
    return analytics.forecast_backtest(t.expense, as_of, already_unique=t.unique)


# --- histories ------------------------------------------------------------

def yearly_price_change(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """How much dearer the items each user keeps buying became from one year to the next."""
    t = Ledger(spark, base_dir, ledger_path)
    return history.yearly_price_change(t.expense, already_unique=t.unique)


def recurring_expenses(spark: SparkSession, base_dir: str, min_months: int = 3, ledger_path=None) -> DataFrame:
    """What each user pays for month after month, such as rent: runs of consecutive months with the same item."""
    t = Ledger(spark, base_dir, ledger_path)
    return recurring.recurring_expenses(t.expense, min_months, already_unique=t.unique)


def spending_level_changes(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """Months in which a user's monthly spending lastingly moved to another level."""
    t = Ledger(spark, base_dir, ledger_path)
    return levels.spending_level_changes(t.expense, already_unique=t.unique)


def categories_bought_together(spark: SparkSession, base_dir: str, min_share: float = 0.005) -> DataFrame:
    """Spending categories that turn up in the same months of the same users, and how much more often than by chance."""
    t = Ledger(spark, base_dir)
    return baskets.categories_bought_together(t.expense, t.category, min_share)


def entry_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30, ledger_path=None) -> DataFrame:
    """Sessions in which users entered expenses: one by one, or many at once."""
    t = Ledger(spark, base_dir, ledger_path)
    return activity.entry_sessions(t.expense, gap_minutes, already_unique=t.unique)


def month_end_restatements(spark: SparkSession, base_dir: str, ledger_path=None) -> DataFrame:
    """How entries made after a month's end changed the total each user saw at its close."""
    t = Ledger(spark, base_dir, ledger_path)
    return history.month_end_restatements(t.expense, already_unique=t.unique)


def signup_cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of each registration month who still record expenses, month by month."""
    t = Ledger(spark, base_dir)
    return history.signup_cohort_activity(t.users, t.expense)


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts connected through shared emails, to be checked as a whole."""
    t = Ledger(spark, base_dir)
    return users.linked_accounts(t.users, t.userlogin)
