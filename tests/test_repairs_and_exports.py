"""Repaired categories and personal data exports on the sample tables."""

import glob
import json

import oracle
import pytest
from ledger_rows import T, category, expense

from spendlens.operators import changes


def test_own_choices_come_first_and_ties_go_to_the_lowest_category(spark):
    when = T(2023, 1, 1)
    rows = [(1, 5, 1, when, 1, False, "Rent"), (2, 4, 1, when, 1, False, "rent "), (3, 99, 1, when, 1, True, "RENT"),
            (4, 0, 2, when, 1, False, "Rent"), (5, 5, 3, when, 1, False, "Rent"), (6, 0, 2, when, 1, False, "New"),
            (7, 0, 2, when, 1, False, " "), (8, 3, 4, when, 1, True, "New"), (9, 3, 3, when, 1, False, " ")]
    repairs = changes.category_repairs(expense(spark, rows + rows[:4]), category(spark))
    assert sorted(map(tuple, repairs.collect())) == [(3, 1, 99, 4), (4, 2, 0, 5)]
