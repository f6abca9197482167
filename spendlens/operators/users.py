"""Users, login emails and colour themes.

``users`` grows with the data and is never broadcast; ``colors`` is a
dimension broadcast after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import or_zero
from spendlens.functions.text import INTEGER_TEXT
from spendlens.operators.aggregates import month_spend_by_user
from spendlens.operators.budgets import dashboard_budget
from spendlens.operators.components import connected_components
from spendlens.operators.hotkeys import splittable

# The theme shown when a user has none or names one that does not exist.
DEFAULT_THEME = (0, "default", "orange.css")


def display_name(first, last):
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def user_display_name(signups: DataFrame) -> DataFrame:
    """The stored display name each signup will get."""
    return signups.select("seq", display_name(F.col("u_firstname"), F.col("u_lastname")).alias("u_name"))


def user_profiles_by_id(users: DataFrame) -> DataFrame:
    """The profile looked up by user id: display name, primary email and role."""
    return users.select("u_id", "u_name", "u_primaryemail", "u_role")


def theme_catalog(colors: DataFrame) -> DataFrame:
    """Every theme a user can choose, as stored."""
    return colors.select("col_id", "col_name", "col_filename")


def user_theme(users: DataFrame, colors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each user's theme, falling back to the default theme."""
    themes = colors.select(F.col("col_id").alias("theme_id"), "col_name", "col_filename")
    joined = users.select("u_id", *keep, "col_id").join(themes, F.col("col_id") == F.col("theme_id"), "left")
    found = F.col("theme_id").isNotNull()
    return joined.select(
        "u_id", *keep,
        F.when(found, F.col("theme_id")).otherwise(F.lit(DEFAULT_THEME[0])).alias("col_id"),
        F.when(found, F.col("col_name")).otherwise(F.lit(DEFAULT_THEME[1])).alias("col_name"),
        F.when(found, F.col("col_filename")).otherwise(F.lit(DEFAULT_THEME[2])).alias("col_filename"))


def lookup_emails(signups: DataFrame) -> DataFrame:
    """The distinct non-null emails of a signup batch."""
    return (signups.where(F.col("u_primaryemail").isNotNull())
            .select(F.col("u_primaryemail").alias("email")).distinct())


def users_by_email(emails: DataFrame, users: DataFrame) -> DataFrame:
    """Users whose primary email equals a looked-up email exactly."""
    found = users.select(
        F.col("u_primaryemail").alias("email"), "u_id", "u_role",
        F.date_trunc("second", F.col("registrationdate")).cast("timestamp_ntz").alias("registrationdate"),
        "u_firstname", "u_lastname", "col_id")
    return emails.join(found, "email")


def resolve_login_emails(emails: DataFrame, userlogin: DataFrame) -> DataFrame:
    """Every user id holding each looked-up login email (NULL ids included)."""
    logins = userlogin.select(F.col("u_email").alias("email"), "u_id").distinct()
    return emails.join(logins, "email")


def shared_login_emails(userlogin: DataFrame) -> DataFrame:
    """Login emails that two or more distinct users can sign in with.

    Distinct (email, user) pairs are formed first, shuffled on both columns,
    and only then counted per email with a partial count, so an email shared
    by a very large number of users is never gathered in one task.
    """
    pairs = userlogin.where(F.col("u_id").isNotNull()).select("u_email", "u_id").distinct()
    return (pairs.groupBy("u_email").agg(F.count("*").alias("n_users"))
            .where(F.col("n_users") >= 2))


def parse_user_id(text):
    """User id text as a bigint when it is integer text that fits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def known_user_submissions(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """Mark each submission by whether its user id names an existing user."""
    parsed = submissions.select("seq", parse_user_id(F.col("user_id")).alias("u_id"))
    ids = users.select(F.col("u_id").alias("known_id"))
    return (parsed.join(ids, F.col("u_id") == F.col("known_id"), "left")
            .select("seq", "u_id", F.col("known_id").isNotNull().alias("known")))


def dashboard_summary(users: DataFrame, budget: DataFrame, expense: DataFrame,
                      colors: DataFrame, as_of, already_unique: bool = False) -> DataFrame:
    """Name, current budget (0 if none), this month's spending and theme, per user."""
    spend = month_spend_by_user(expense, as_of, already_unique=already_unique)
    return (user_theme(users, colors, keep=("u_name",))
            .join(dashboard_budget(budget), "u_id", "left")
            .join(spend, "u_id", "left")
            .select("u_id", "u_name", or_zero(F.col("budget")).alias("budget"),
                    or_zero(F.col("month_spend")).alias("month_spend"),
                    "col_id", "col_name", "col_filename"))


def linked_accounts(users: DataFrame, userlogin: DataFrame) -> DataFrame:
    """Accounts connected through shared emails, directly or through other accounts.

    Every account is linked with the smallest id that holds one of its emails,
    so an email held by n accounts costs n links. Needs a checkpoint folder.
    """
    logins = userlogin.join(users.select("u_id"), "u_id", "left_semi").select("u_id", F.col("u_email").alias("email"))
    held = users.select("u_id", F.col("u_primaryemail").alias("email")).union(logins).where(F.col("email").isNotNull()).distinct()
    owner = held.groupBy("email").agg(F.min("u_id").alias("owner"))
    links = held.join(splittable(owner), "email").where(F.col("u_id") != F.col("owner")).select("u_id", "owner")
    groups = connected_components(links, "u_id", "owner")
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(splittable(sizes), "component").select(F.col("node").alias("u_id"), F.col("component").alias("group_id"), "accounts")
