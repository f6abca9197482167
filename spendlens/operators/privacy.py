"""Copies of the ledger without personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.pseudonyms import pseudonym
from spendlens.operators.expenses import unique_expenses


def pseudonymized_tables(users: DataFrame, budget: DataFrame, expense: DataFrame, secret: str,
                         already_unique: bool = False) -> dict[str, DataFrame]:
    """Users, budgets and distinct expenses with a ``user_key`` in place of ``u_id``.

    Only the columns named here are copied: names, emails, item names and
    descriptions stay behind, and so does whatever column is added later.
    """
    key = pseudonym(users.sparkSession, F.col("u_id"), secret).alias("user_key")
    rows = expense.select("ex_id", "u_id", "cat_id", "dateofpurchase", "price", "deleted")
    return {
        "users": users.select(key, "u_role", "registrationdate", "col_id"),
        "budget": budget.select("b_id", "b_amount", "b_starting_date", key, "b_active", "addeddate"),
        "expense": unique_expenses(rows, already_unique).select("ex_id", key, "cat_id", "dateofpurchase", "price", "deleted"),
    }


def personal_records(users: DataFrame, userlogin: DataFrame, budget: DataFrame, expense: DataFrame, category: DataFrame,
                     colors: DataFrame) -> DataFrame:
    """Everything stored about each user as (u_id, table, record), a record being one row of that table in JSON.

    A record begins with the table's name and holds all of the row's columns,
    nulls included, with the theme's or category's name added. Equal rows give
    one record; rows without a user belong to nobody. Rows are dealt out by
    ranges of users before copies are dropped, so one shuffle serves both and a
    user with very many expenses is spread over several partitions.
    """
    def once(df: DataFrame, *keys: str) -> DataFrame:
        return df.where(F.col("u_id").isNotNull()).repartitionByRange("u_id", *keys).distinct()

    def names(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.min(name).alias(name))

    tables = {
        "users": once(users).join(names(colors, "col_id", "col_name"), "col_id", "left"),
        "userlogin": once(userlogin),
        "budget": once(budget),
        "expense": once(expense, "ex_id").join(names(category, "cat_id", "cat_name"), "cat_id", "left"),
    }
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    records = None
    for name, df in tables.items():
        table = F.lit(name).alias("table")
        rows = df.select("u_id", table, F.to_json(F.struct(table, *df.columns), options).alias("record"))
        records = rows if records is None else records.unionByName(rows)
    return records


def personal_data_contents(records: DataFrame) -> DataFrame:
    """For every user with a record: whether one is a profile, and the number of logins, budgets and expenses."""
    count = lambda table, name: F.count_if(F.col("table") == table).alias(name)
    return records.groupBy("u_id").agg(F.bool_or(F.col("table") == "users").alias("has_profile"),
                                       count("userlogin", "logins"), count("budget", "budgets"), count("expense", "expenses"))
