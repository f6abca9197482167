"""Lasting changes in how much users spend a month."""

from __future__ import annotations

import sys
from bisect import bisect_left
from itertools import pairwise
from statistics import median

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.expenses import live_only, unique_expenses

# The functions below travel to the executors with the job, so that the library needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distances_from_median(values: list[int]) -> list[int]:
    """For every beginning of ``values``, the sum of its values' distances from their median."""
    ordered: list[int] = []
    total = lower = 0  # the sums of all values and of the lower half
    found = []
    for n, value in enumerate(values, 1):
        place, half = bisect_left(ordered, value), n // 2
        ordered.insert(place, value)
        total += value
        if n % 2:
            lower += value - ordered[half] if place < half else 0
        else:
            lower += value if place < half else ordered[half - 1]
        found.append(total - 2 * lower - (ordered[half] if n % 2 else 0))
    return found


def split_into_levels(totals: list[int], shortest: int = 12, penalty: int = 6) -> list[int]:
    """Where the levels of a series begin, the first one left out.

    The split has the lowest cost: each value's distance from the median of its
    level, plus ``penalty`` times the noise for every level. Noise is the median
    step between successive values, steps of 0 left out. Of equally cheap splits
    the one with the fewest levels wins, then the one that changes earliest.
    Values are integers, so costs are exact; all are doubled for medians of an
    even number of steps.
    """
    n = len(totals)
    steps = [abs(b - a) for a, b in pairwise(totals) if a != b]
    per_level = int(2 * penalty * median(steps)) if steps else 0
    if n < 2 * shortest or 2 * distances_from_median(totals)[-1] <= per_level:
        return []
    far = np.int64(1) << 60
    spread = np.full((n, n + 1), far)
    for begin in (0, *range(shortest, n - shortest + 1)):
        spread[begin, begin + shortest:] = distances_from_median(totals[begin:])[shortest - 1:]
    # For every end: the lowest cost so far, and where the levels of that split change.
    cost, changes = np.full(n + 1, far), {0: []}
    cost[0] = 0
    for end in range(shortest, n + 1):
        options = cost[:end - shortest + 1] + 2 * spread[:end - shortest + 1, end]
        cheapest = np.flatnonzero(options == options.min())
        changes[end] = min(([*changes[at], int(at)] if at else [] for at in cheapest), key=lambda found: (len(found), found))
        cost[end] = options.min() + per_level
    return changes[n]


def level_changes(series: Column) -> Column:
    """(month, median before, median after) for every change of level in an array of (month, cents); gaps count as 0."""

    def changes(held) -> list[dict]:
        first = min(x["month"] for x in held)
        totals = [0] * (max(x["month"] for x in held) - first + 1)
        for x in held:
            totals[x["month"] - first] = x["cents"]
        cuts = [0, *split_into_levels(totals), len(totals)]
        levels = [median(totals[a:b]) / 100 for a, b in pairwise(cuts)]
        return [{"month": first + at, "before": before, "after": after}
                for at, before, after in zip(cuts[1:], levels, levels[1:], strict=False)]

    @F.pandas_udf("array<struct<month:int,before:double,after:double>>")
    def find(many: pd.Series) -> pd.Series:
        return many.map(changes)

    return find(series)


def spending_level_changes(expense: DataFrame, already_unique: bool = False) -> DataFrame:
    """Months in which a user's monthly spending lastingly moved to another level.

    Looks at users whose spending spans two years or more. Spark sums the
    expenses per user and month; only a user's series of months, never the
    expenses, meets in one place.
    """
    rows = live_only(expense.select("ex_id", "u_id", "dateofpurchase", "price", "deleted")).drop("deleted")
    month = (12 * (F.year("dateofpurchase") - 1970) + F.month("dateofpurchase") - 1).alias("month")
    totals = (unique_expenses(rows, already_unique).groupBy("u_id", month)
              .agg((100 * F.sum("price")).cast("long").alias("cents")))
    series = (totals.groupBy("u_id").agg(F.collect_list(F.struct("month", "cents")).alias("series"),
                                         (F.max("month") - F.min("month") + 1).alias("months"))
              .where(F.col("months") >= 24))
    return (series.select("u_id", F.explode(level_changes("series")).alias("change"))
            .select("u_id", F.add_months(F.lit("1970-01-01").cast("date"), F.col("change.month")).alias("month_start"),
                    F.col("change.before").alias("level_before"), F.col("change.after").alias("level_after")))
