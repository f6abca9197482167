"""The ledger's reports as SQL functions, for users who work in Spark SQL.

``register_ledger_functions`` exposes the ledger tables as temporary views
under their own names and defines SQL functions over them, with named and
default arguments:

* ``month_spine(start_ts, end_ts)`` -- table: every month of the range per user;
* ``month_comparison(start_ts, end_ts, category_id => NULL, user_id => NULL)``
  -- table: monthly live spending and percent change from the first month;
* ``budget_per_month(user_id => NULL)`` -- table: the budget in force per month;
* ``current_month_spend(user_id, as_of)`` -- scalar: live spending in as_of's month;
* ``remaining_budget(user_id, as_of)`` -- scalar: current budget minus that spending;
* ``percent_change(value, base)`` -- scalar: the truncated percent change.

The bodies are plain Spark SQL, so Catalyst inlines them into the calling
query and optimises them like any other plan; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import defaults
from spendlens.sources.tables import SCHEMAS, read_table

LEDGER_VIEWS = ["users", "expense", "category", "budget", "colors", "userlogin"]

FUNCTIONS = [
    """
CREATE OR REPLACE TEMPORARY FUNCTION percent_change(value DECIMAL(18,2), base DECIMAL(18,2))
RETURNS DOUBLE
RETURN CASE WHEN base IS NULL OR base = 0 THEN 0.0
            ELSE CAST(((value - base) * 10000) div base AS DOUBLE) / 100 END
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION month_spine(start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ)
RETURNS TABLE (u_id BIGINT, month_start DATE, month STRING, year STRING,
               month_value INT, year_value INT)
RETURN
SELECT u_id, m, date_format(m, 'MM'), date_format(m, 'yyyy'), month(m), year(m)
FROM users
LATERAL VIEW explode(
  CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND trunc(start_ts, 'MM') <= trunc(end_ts, 'MM')
       THEN sequence(trunc(start_ts, 'MM'), trunc(end_ts, 'MM'), INTERVAL 1 MONTH)
       ELSE CAST(array() AS ARRAY<DATE>) END) months AS m
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION month_comparison(
  start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, category_id INT DEFAULT NULL,
  user_id BIGINT DEFAULT NULL)
RETURNS TABLE (u_id BIGINT, month_start DATE, month STRING, year STRING,
               sum DECIMAL(18,2), difference DOUBLE)
RETURN
WITH sel AS (
  SELECT DISTINCT e.ex_id, e.u_id, e.dateofpurchase, e.price
  FROM expense e LEFT JOIN category c ON c.cat_id = e.cat_id
  WHERE NOT e.deleted
    AND e.dateofpurchase >= start_ts
    AND e.dateofpurchase < CAST(add_months(trunc(end_ts, 'MM'), 1) AS TIMESTAMP_NTZ)
    AND (category_id IS NULL OR category_id < 0
         OR e.cat_id = category_id OR c.cat_superior_cat_id = category_id)
    AND (user_id IS NULL OR e.u_id = user_id)
),
monthly AS (
  SELECT u_id, map_from_entries(collect_list(struct(m, total))) AS by_month
  FROM (SELECT u_id, trunc(dateofpurchase, 'MM') AS m, CAST(sum(price) AS DECIMAL(18,2)) AS total
        FROM sel GROUP BY 1, 2)
  GROUP BY u_id
),
spine AS (
  SELECT s.u_id, s.month_start, s.month, s.year,
         coalesce(try_element_at(mo.by_month, s.month_start), CAST(0 AS DECIMAL(18,2))) AS total,
         coalesce(try_element_at(mo.by_month, trunc(start_ts, 'MM')), CAST(0 AS DECIMAL(18,2))) AS base
  FROM month_spine(start_ts, end_ts) s LEFT JOIN monthly mo ON mo.u_id = s.u_id
  WHERE user_id IS NULL OR s.u_id = user_id
)
SELECT u_id, month_start, month, year, total, percent_change(total, base) FROM spine
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION budget_per_month(user_id BIGINT DEFAULT NULL)
RETURNS TABLE (u_id BIGINT, month_start DATE, month STRING, year STRING, budget DECIMAL(18,2))
RETURN
WITH winners AS (
  SELECT u_id, trunc(b_starting_date, 'MM') AS m, max(struct(b_starting_date, b_id, b_amount)) AS v
  FROM budget WHERE b_active AND (user_id IS NULL OR u_id = user_id)
  GROUP BY 1, 2
),
spans AS (
  SELECT u_id, map_from_entries(collect_list(struct(m, v.b_amount))) AS by_month,
         min(m) AS lo, max(m) AS hi
  FROM winners GROUP BY u_id
),
months AS (
  SELECT u_id, by_month, month_start FROM spans
  LATERAL VIEW explode(sequence(lo, hi, INTERVAL 1 MONTH)) t AS month_start
)
SELECT u_id, month_start, date_format(month_start, 'MM'), date_format(month_start, 'yyyy'),
       last(try_element_at(by_month, month_start), true) OVER (
         PARTITION BY u_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM months
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION current_month_spend(user_id BIGINT, as_of TIMESTAMP_NTZ)
RETURNS DECIMAL(18,2)
RETURN SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) FROM (
  SELECT DISTINCT ex_id, price FROM expense
  WHERE u_id = user_id AND NOT deleted
    AND dateofpurchase >= CAST(trunc(as_of, 'MM') AS TIMESTAMP_NTZ)
    AND dateofpurchase < CAST(add_months(trunc(as_of, 'MM'), 1) AS TIMESTAMP_NTZ))
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION remaining_budget(user_id BIGINT, as_of TIMESTAMP_NTZ)
RETURNS DECIMAL(18,2)
RETURN SELECT CAST(b.amount - s.spend AS DECIMAL(18,2))
FROM (SELECT max(struct(b_starting_date, b_id, b_amount)).b_amount AS amount
      FROM budget WHERE b_active AND u_id = user_id) b,
     (SELECT coalesce(sum(price), 0) AS spend FROM (
        SELECT DISTINCT ex_id, price FROM expense
        WHERE u_id = user_id AND NOT deleted
          AND dateofpurchase >= CAST(trunc(as_of, 'MM') AS TIMESTAMP_NTZ)
          AND dateofpurchase < CAST(add_months(trunc(as_of, 'MM'), 1) AS TIMESTAMP_NTZ))) s
""",
]


def register_ledger_functions(spark: SparkSession, base_dir: str) -> None:
    """Register the ledger tables as temporary views and define the SQL functions."""
    for name in LEDGER_VIEWS:
        if name in SCHEMAS:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)


def sql_callable_functions(spark: SparkSession, base_dir: str, start=defaults.START,
                           end=defaults.END) -> DataFrame:
    """Register the functions and call the month comparison through SQL."""
    register_ledger_functions(spark, base_dir)
    return spark.sql(
        "SELECT * FROM month_comparison(start_ts => CAST(:lo AS TIMESTAMP_NTZ), "
        "end_ts => CAST(:hi AS TIMESTAMP_NTZ))", args={"lo": start, "hi": end})
