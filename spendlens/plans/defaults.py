"""Default parameters of the jobs.

The comparison range starts mid-month (so the first month is partial) and
ends mid-month (so the last month is extended to its end); ``AS_OF`` stands in
for "now" in every job that needs a current month or day.
"""

START = "2023-07-10 08:00:00"
END = "2024-06-20 00:00:00"
AS_OF = "2024-06-15 12:00:00"
HISTORY_CATEGORY_ID = 6
# A reference time whose following month is complete in the history, for backtests.
BACKTEST_AS_OF = "2024-05-15 12:00:00"
