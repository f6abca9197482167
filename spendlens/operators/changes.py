"""Batch changes to ledger tables: each takes a table and a batch of requests
and returns the table's next version (Parquet has no UPDATE), plus the
requests it rejected. Request order is the unique ``seq`` column; "latest
request wins" is an aggregation (``max_by`` over ``seq``), never a sort of
the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from spendlens.functions.dates import as_ts, month_start, ts_lit
from spendlens.functions.text import normalize_name
from spendlens.operators.expenses import live_only, unique_expenses
from spendlens.operators.serial import max_or_zero, with_rank
from spendlens.operators.users import display_name
from spendlens.sources import monthtable
from spendlens.sources.tables import EXPENSE, EXPENSE_COLUMNS

BUDGET_COLUMNS = ["b_id", "b_amount", "b_starting_date", "u_id", "b_active", "addeddate"]
USER_COLUMNS = ["u_id", "u_role", "registrationdate", "u_primaryemail", "u_firstname",
                "u_lastname", "u_name", "col_id"]


def merge_expense_extract(extract: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Rows of the extract whose ``ex_id`` the ledger does not hold yet, one per id.

    Appending the result to the ledger merges the extract; merging the same
    extract again appends nothing. Equal ids carry identical rows, so the
    join may also use the purchase month, which lets Spark prune the
    ledger's month partitions to those present in the extract.
    """
    rows = unique_expenses(extract).withColumn("purchase_month", month_start(F.col("dateofpurchase")))
    if ledger is None:
        return rows
    held = ledger.select("purchase_month", "ex_id")
    return rows.join(held, ["purchase_month", "ex_id"], "left_anti")


def apply_delete_requests(expense: DataFrame, requests: DataFrame,
                          already_unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Soft-delete or restore flags; the request with the largest ``seq`` wins.

    A NULL flag means delete. Returns (ledger, requests naming no expense).
    """
    latest = (requests.select("ex_id", "seq", F.coalesce(F.col("deleted"), F.lit(True)).alias("flag"))
              .groupBy("ex_id").agg(F.max_by("flag", "seq").alias("new_deleted")))
    updated = unique_expenses(expense, already_unique).join(latest, "ex_id", "left").select(
        *[F.coalesce(F.col("new_deleted"), F.col("deleted")).alias("deleted") if c == "deleted"
          else F.col(c) for c in EXPENSE_COLUMNS])
    return updated, unknown_delete_requests(expense, requests)


def unknown_delete_requests(expense: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that name no expense."""
    return requests.join(expense.select("ex_id"), "ex_id", "left_anti")


#: A ledger whose rows also hold the ``seq`` of the request that last set their flag.
FLAGGED_LEDGER = StructType(list(EXPENSE.fields)).add("flag_seq", LongType())


def start_flagged_ledger(expense: DataFrame, path: str, already_unique: bool = False) -> None:
    """Lay the expenses out by purchase month as version 0 of the table at ``path``, unless it exists."""
    if monthtable.last_version(expense.sparkSession, path) is None:
        rows = unique_expenses(expense.select(*EXPENSE_COLUMNS), already_unique)
        monthtable.write_months(rows.withColumn("flag_seq", F.lit(None).cast("bigint")), path, version=0)


def upsert_delete_flags(requests: DataFrame, path: str, version: int) -> None:
    """Commit a version of the table at ``path`` with the requests applied; only months they touch are rewritten.

    A request counts if its ``seq`` is above that of the request which last set
    the expense's flag. Batches of requests may thus come in any order, and
    applying one again changes nothing. A version that is committed already
    stays as it is.
    """
    spark = requests.sparkSession
    base = monthtable.last_version(spark, path, before=version)
    if monthtable.last_version(spark, path) != base:
        return
    newest = (requests.groupBy("ex_id")
              .agg(F.max_by(F.struct("seq", F.coalesce("deleted", F.lit(True)).alias("flag")), "seq").alias("new")))
    held = monthtable.read(spark, path, FLAGGED_LEDGER, base).select("ex_id", "flag_seq", monthtable.MONTH)
    updates = (newest.join(held, "ex_id").where(F.col("flag_seq").isNull() | (F.col("new.seq") > F.col("flag_seq")))
               .select("ex_id", "new", monthtable.MONTH)).persist()
    touched = {monthtable.month_folder(r[0]) for r in updates.select(monthtable.MONTH).distinct().collect()}
    rows = monthtable.read(spark, path, FLAGGED_LEDGER, base, touched).join(updates.drop(monthtable.MONTH), "ex_id", "left")
    value = {"deleted": F.coalesce("new.flag", "deleted"), "flag_seq": F.coalesce("new.seq", "flag_seq")}
    monthtable.write_months(rows.select(*[value.get(c, F.col(c)).alias(c) for c in FLAGGED_LEDGER.fieldNames()]), path, version)
    updates.unpersist()


def double_submissions(expense: DataFrame, window_seconds: int = 60, already_unique: bool = False) -> DataFrame:
    """Live expenses entered again within ``window_seconds`` of an equal one, with the first of their chain.

    Equal means the same user, name, category, purchase time and price. Of a
    chain of quick repeats only the first is no double. A group to be ordered
    is one user's entries of a single purchase.
    """
    same = ["u_id", "ex_name", "cat_id", "dateofpurchase", "price"]
    rows = unique_expenses(live_only(expense.select("ex_id", "addeddatetime", *same, "deleted")).drop("deleted"), already_unique)
    order = Window.partitionBy(*same).orderBy("addeddatetime", "ex_id")
    first = F.lag("addeddatetime").over(order) + F.make_dt_interval(secs=F.lit(window_seconds)) < F.col("addeddatetime")
    chained = rows.withColumn("first", F.coalesce(first, F.lag("ex_id").over(order).isNull()))
    original = F.last(F.when(F.col("first"), F.col("ex_id")), ignorenulls=True).over(order)
    return (chained.withColumn("original_ex_id", original).where(~F.col("first"))
            .select("ex_id", "u_id", "price", "original_ex_id"))


def delete_doubles(expense: DataFrame, doubles: DataFrame, already_unique: bool = False) -> DataFrame:
    """The ledger, one row per expense, with ``doubles`` marked deleted and all else unchanged."""
    marks = doubles.select("ex_id", F.lit(True).alias("is_double"))
    flag = F.coalesce(F.col("is_double"), F.col("deleted"))
    return unique_expenses(expense, already_unique).join(marks, "ex_id", "left").select(
        *[flag.alias(c) if c == "deleted" else F.col(c) for c in EXPENSE_COLUMNS])


def category_repairs(expense: DataFrame, category: DataFrame, already_unique: bool = False) -> DataFrame:
    """A known category for each expense whose own doesn't exist: (ex_id, u_id, old_cat_id, new_cat_id).

    It is the one most often given to the item's name, by the same user if they
    ever filed that name, else by all users; ties go to the lowest id. Names
    compare without outer white space and letter case. Choices are counted and
    looked up once for every user and name, not for every expense.
    """
    known = category.select("cat_id").distinct().withColumn("known", F.lit(True))
    rows = (unique_expenses(expense.select("ex_id", "u_id", "cat_id", "ex_name", "deleted"), already_unique)
            .withColumn("name", normalize_name(F.col("ex_name"))).where(F.col("name") != "").drop("ex_name")
            .join(known, "cat_id", "left"))
    unfiled = rows.where(F.col("known").isNull())
    choice = F.max_by("cat_id", F.struct("n", -F.col("cat_id")))
    counts = (rows.where(F.col("known") & ~F.col("deleted")).groupBy("u_id", "name", "cat_id").agg(F.count("*").alias("n")))
    own = counts.groupBy("u_id", "name").agg(choice.alias("own"))
    common = (counts.groupBy("name", "cat_id").agg(F.sum("n").alias("n")).groupBy("name").agg(choice.alias("common")))
    found = (unfiled.select("u_id", "name").distinct().join(own, ["u_id", "name"], "left").join(common, "name")
             .select("u_id", "name", F.coalesce("own", "common").alias("new_cat_id")))
    return unfiled.join(found, ["u_id", "name"]).select("ex_id", "u_id", F.col("cat_id").alias("old_cat_id"), "new_cat_id")


def file_under(expense: DataFrame, repairs: DataFrame, already_unique: bool = False) -> DataFrame:
    """The ledger, one row per expense, with the categories of ``repairs`` and all else unchanged."""
    category = F.coalesce("new_cat_id", "cat_id").alias("cat_id")
    return unique_expenses(expense, already_unique).join(repairs.select("ex_id", "new_cat_id"), "ex_id", "left").select(
        *[category if c == "cat_id" else F.col(c) for c in EXPENSE_COLUMNS])


def _budget_key(ts, compat: bool):
    return F.month(ts) if compat else month_start(ts)


def apply_budget_requests(budget: DataFrame, requests: DataFrame, users: DataFrame,
                          compat: bool = False) -> tuple[DataFrame, DataFrame]:
    """Versioned budget upsert, applied as if one request after another in ``seq`` order.

    Each request deactivates the user's versions starting in the same
    calendar month as ``changed_at`` (with ``compat``, the same month number
    in any year) and adds an active version starting on that month's 1st.
    Applied in order, the net effect is: every touched (user, key) keeps only
    the version added by its last request active. Returns (budget, rejects).
    """
    known = users.select("u_id")
    applied = requests.join(known, "u_id", "left_semi")
    rejected = requests.join(known, "u_id", "left_anti").withColumn("reason", F.lit("unknown_user"))
    keyed = applied.withColumn("_key", _budget_key(F.col("changed_at"), compat))
    last = keyed.groupBy("u_id", "_key").agg(F.max("seq").alias("_last_seq"))
    old = (budget.withColumn("_key", _budget_key(F.col("b_starting_date"), compat))
           .join(last.select("u_id", "_key", F.lit(True).alias("_touched")), ["u_id", "_key"], "left")
           .withColumn("b_active", F.when(F.col("_touched"), F.lit(False)).otherwise(F.col("b_active")))
           .select(*BUDGET_COLUMNS))
    ranked = with_rank(keyed, "seq", "_rank")
    new = (ranked.join(last, ["u_id", "_key"])
           .select((max_or_zero(budget, "b_id") + F.col("_rank")).alias("b_id"),
                   F.col("b_amount"),
                   as_ts(month_start(F.col("changed_at"))).alias("b_starting_date"),
                   F.col("u_id"),
                   (F.col("seq") == F.col("_last_seq")).alias("b_active"),
                   F.col("changed_at").alias("addeddate")))
    return old.unionByName(new), rejected


def apply_theme_requests(users: DataFrame, colors: DataFrame,
                         requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users with their latest accepted theme; (users, rejected requests)."""
    themes = colors.select(F.col("col_id").alias("_theme"))
    checked = requests.join(themes, requests.col_id == themes._theme, "left")
    accepted = checked.where(F.col("_theme").isNotNull()).select("seq", "u_id", "col_id")
    latest = accepted.groupBy("u_id").agg(F.max_by("col_id", "seq").alias("_new_col"))
    updated = users.join(latest, "u_id", "left").select(
        *[F.coalesce(F.col("_new_col"), F.col("col_id")).alias("col_id") if c == "col_id"
          else F.col(c) for c in USER_COLUMNS])
    known = users.select(F.col("u_id").alias("_known"))
    rejected = (checked.join(known, checked.u_id == known._known, "left")
                .where(F.col("_theme").isNull() | F.col("_known").isNull())
                .select("seq", "u_id", "col_id",
                        F.when(F.col("_theme").isNull(), F.lit("unknown_theme"))
                        .otherwise(F.lit("unknown_user")).alias("reason")))
    return updated, rejected


def judge_signups(signups: DataFrame, users: DataFrame, userlogin: DataFrame,
                  colors: DataFrame) -> DataFrame:
    """Each signup with the first reason it is rejected (NULL when accepted).

    Only the batch's own emails are looked up in the (large) user and login
    tables: both are semi-joined with the batch's distinct emails before
    anything is de-duplicated.
    """
    wanted = (signups.where(F.col("u_primaryemail").isNotNull())
              .select(F.col("u_primaryemail").alias("_email")).distinct())
    taken = (users.select(F.col("u_primaryemail").alias("_email"))
             .unionByName(userlogin.select(F.col("u_email").alias("_email")))
             .join(wanted, "_email", "left_semi").distinct()
             .withColumn("_taken", F.lit(True)))
    repeated = (signups.where(F.col("u_primaryemail").isNotNull())
                .groupBy(F.col("u_primaryemail").alias("_email")).count()
                .where(F.col("count") > 1).select("_email", F.lit(True).alias("_repeated")))
    themes = colors.select(F.col("col_id").alias("_theme"))
    s = (signups.join(themes, signups.col_id == themes._theme, "left")
         .join(taken, F.col("u_primaryemail") == taken._email, "left").drop("_email")
         .join(repeated, F.col("u_primaryemail") == repeated._email, "left").drop("_email"))
    required = ["u_role", "u_primaryemail", "u_firstname", "u_lastname"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    reason = (F.when(missing, F.lit("missing_required"))
              .when(F.col("col_id").isNotNull() & F.col("_theme").isNull(), F.lit("unknown_theme"))
              .when(F.col("_taken").isNotNull(), F.lit("email_taken"))
              .when(F.col("_repeated").isNotNull(), F.lit("duplicate_in_batch")))
    return s.select("seq", "u_role", "u_primaryemail", "u_firstname", "u_lastname", "col_id",
                    reason.alias("reason"))


def register_signups(signups: DataFrame, users: DataFrame, userlogin: DataFrame,
                     colors: DataFrame, as_of, keep_seq: bool = False) -> tuple[DataFrame, DataFrame]:
    """New user rows for accepted signups, and the rejected signups with reasons.

    With ``keep_seq`` each new row also carries its signup's ``seq``, which
    lets a job record what it has already registered.
    """
    judged = judge_signups(signups, users, userlogin, colors)
    accepted = with_rank(judged.where(F.col("reason").isNull()), "seq", "_rank")
    new_users = accepted.select(*(["seq"] if keep_seq else []),
        (max_or_zero(users, "u_id") + F.col("_rank")).alias("u_id"), "u_role",
        ts_lit(as_of).alias("registrationdate"), "u_primaryemail", "u_firstname", "u_lastname",
        display_name(F.col("u_firstname"), F.col("u_lastname")).alias("u_name"), "col_id")
    return new_users, judged.where(F.col("reason").isNotNull())


def append_logins(userlogin: DataFrame, new_users: DataFrame) -> DataFrame:
    """Existing logins unchanged (repeats kept), then one login per new user."""
    return userlogin.select("u_id", "u_email").unionByName(
        new_users.select("u_id", F.col("u_primaryemail").alias("u_email")))


def resolve_natural_keys(category: DataFrame, colors: DataFrame) -> DataFrame:
    """Name-to-id lookup for loading; names held by several rows stay unresolved."""
    def resolve(df: DataFrame, kind: str, name: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(name).alias("name"))
                .agg(F.count("*").alias("matches"), F.min(key).alias("_id"))
                .select(F.lit(kind).alias("kind"), "name",
                        F.when(F.col("matches") == 1, F.col("_id")).cast("int").alias("resolved_id"),
                        "matches"))
    return (resolve(category, "category", "cat_name", "cat_id")
            .unionByName(resolve(colors, "theme", "col_name", "col_id")))


def new_expense_rows(validated: DataFrame, base_id, as_of) -> DataFrame:
    """Expense rows for accepted submissions: ids continue after ``base_id`` in
    ``seq`` order; both audit times are ``as_of``; not deleted."""
    accepted = with_rank(validated.where(F.col("accepted")), "seq", "_rank")
    now = ts_lit(as_of)
    return accepted.select(
        "seq", (base_id + F.col("_rank")).alias("ex_id"), "ex_name", "cat_id", "u_id",
        now.alias("addeddatetime"), now.alias("lastmodificationdate"), "dateofpurchase",
        "description", "price", F.lit(False).alias("deleted"))
