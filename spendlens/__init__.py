"""spendlens: expense-ledger analytics on Spark DataFrames.

Every report is computed for all users in one distributed plan. Operators are
plain functions from DataFrames to DataFrames (``spendlens.operators``); jobs
that read a folder of ledger tables and return a report live in
``spendlens.plans``; continuous variants live in ``spendlens.streaming``.
"""

__version__ = "0.1.0"
