"""Jobs: read a folder of ledger tables, run one report or batch, return a DataFrame.

Each job takes ``(spark, base_dir)`` plus keyword parameters with working
defaults (see ``defaults``), so it can be scheduled as is or called with a
user's own range, category or reference time.
"""
