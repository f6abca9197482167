"""Integrity checks. Parquet enforces no keys or constraints, so each rule of
the ledger's schema becomes a job that returns the offending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary and unique keys: (check name, table, key columns).
UNIQUE_KEYS = [
    ("users.u_id", "users", ["u_id"]),
    ("budget.b_id", "budget", ["b_id"]),
    ("category.cat_id", "category", ["cat_id"]),
    ("colors.col_id", "colors", ["col_id"]),
    ("colors.col_name", "colors", ["col_name"]),
    ("colors.col_filename", "colors", ["col_filename"]),
    ("expense.ex_id", "expense", ["ex_id"]),
    ("userlogin.u_id,u_email", "userlogin", ["u_id", "u_email"]),
    ("budget.b_id,u_id", "budget", ["b_id", "u_id"]),
]

# Foreign keys: (check name, table, column, row key column, parent table, parent column).
FOREIGN_KEYS = [
    ("userlogin.u_id", "userlogin", "u_id", "u_email", "users", "u_id"),
    ("budget.u_id", "budget", "u_id", "b_id", "users", "u_id"),
    ("expense.u_id", "expense", "u_id", "ex_id", "users", "u_id"),
    ("users.col_id", "users", "col_id", "u_id", "colors", "col_id"),
    ("category.cat_superior_cat_id", "category", "cat_superior_cat_id", "cat_id", "category", "cat_id"),
]

# Columns declared NOT NULL, per table (signups follow the users rules).
REQUIRED = {
    "users": ["u_role", "u_primaryemail", "u_firstname", "u_lastname"],
    "userlogin": ["u_email"],
    "colors": ["col_id", "col_name", "col_filename"],
    "budget": ["b_id", "b_amount", "b_starting_date", "u_id", "b_active", "addeddate"],
    "category": ["cat_id", "cat_name"],
    "expense": ["ex_id", "ex_name", "cat_id", "u_id", "addeddatetime", "lastmodificationdate",
                "dateofpurchase", "price", "deleted"],
    "signups": ["u_role", "u_primaryemail", "u_firstname", "u_lastname"],
}


def email_conflicts(users: DataFrame, userlogin: DataFrame) -> DataFrame:
    """Users whose primary email is another user's primary or login email.

    Pairs of users sharing a primary email are formed only among the users
    whose email occurs more than once (found first by a partial aggregation),
    so the self-join never sees the vast majority of users whose email is
    unique.
    """
    mine = users.select("u_id", "u_primaryemail")
    shared = (mine.groupBy("u_primaryemail").count().where(F.col("count") > 1)
              .select("u_primaryemail"))
    sharing = mine.join(shared, "u_primaryemail", "left_semi")
    others = sharing.select(F.col("u_id").alias("other_u_id"), F.col("u_primaryemail").alias("email"))
    primary = (sharing.join(others, sharing.u_primaryemail == others.email)
               .where(F.col("u_id") != F.col("other_u_id"))
               .select("u_id", "u_primaryemail", F.lit("primary").alias("source"), "other_u_id"))
    logins = userlogin.select(F.col("u_email").alias("email"), F.col("u_id").alias("other_u_id"))
    login = (mine.join(logins, mine.u_primaryemail == logins.email)
             .where(F.col("other_u_id").isNull() | (F.col("other_u_id") != F.col("u_id")))
             .select("u_id", "u_primaryemail", F.lit("login").alias("source"), "other_u_id"))
    return primary.unionByName(login).distinct()


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key value held by more than one row; keys with a NULL part never conflict."""
    parts = []
    for check, table, cols in UNIQUE_KEYS:
        rows = tables[table].select(*cols).dropna(subset=cols)
        parts.append(rows.groupBy(*cols).count().where(F.col("count") > 1)
                     .select(F.lit(check).alias("check"), _key_text(cols).alias("key_value"),
                             F.col("count").alias("n")))
    return _union(parts)


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key names a missing parent; NULL keys pass.

    The distinct key values of the child table are found first (a partial
    aggregation, so a key held by a third of the rows costs no more than any
    other), only those values are checked against the parent, and the child
    rows are then picked by the few missing values. Equal violations count once;
    rows that share a key but name different missing parents all stay.
    """
    parts = []
    for check, table, col, row_key, parent, parent_col in FOREIGN_KEYS:
        rows = tables[table].where(F.col(col).isNotNull()).select(
            F.col(row_key).cast("string").alias("row_key"), F.col(col).cast("bigint").alias("missing_value"))
        keys = tables[parent].select(F.col(parent_col).cast("bigint").alias("pk")).where(F.col("pk").isNotNull())
        values = rows.select("missing_value").distinct()
        missing = values.join(keys, values.missing_value == keys.pk, "left_anti")
        parts.append(rows.join(missing, "missing_value", "left_semi")
                     .select(F.lit(check).alias("check"), "row_key", "missing_value").distinct())
    return _union(parts)


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row key, column) for every NULL in a required column."""
    parts = []
    for table, cols in REQUIRED.items():
        df = tables[table]
        first = df.columns[0]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(df.select(F.coalesce(F.col(first).cast("string"), F.lit("")).alias("row_key"),
                               F.explode(nulls).alias("column_name"))
                     .select(F.lit(table).alias("table_name"), "row_key", "column_name").distinct())
    return _union(parts)


def check_names() -> list[str]:
    """Every check the integrity audit reports, in a fixed order."""
    return ([c for c, *_ in UNIQUE_KEYS] + [c for c, *_ in FOREIGN_KEYS]
            + [f"required.{t}" for t in REQUIRED] + ["email_conflicts"])


def violation_counts(dups: DataFrame, orphans: DataFrame, missing: DataFrame,
                     conflicts: DataFrame) -> DataFrame:
    """Number of offending rows per check, 0 for checks that found none."""
    counts = _union([
        dups.groupBy("check").count(),
        orphans.groupBy("check").count(),
        missing.groupBy(F.concat(F.lit("required."), F.col("table_name")).alias("check")).count(),
        conflicts.groupBy(F.lit("email_conflicts").alias("check")).count(),
    ])
    spark = dups.sparkSession
    names = spark.createDataFrame([(n,) for n in check_names()], "check string")
    return (names.join(counts, "check", "left")
            .select("check", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("violations")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
