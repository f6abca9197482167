"""The command line runs a job by name with text parameters."""

import os

from spendlens.__main__ import main


def test_runs_a_job_with_parameters(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "result")
    assert main(["monthly_comparison", base, "--param", "start=2024-01-01 00:00:00",
                 "--param", "end=2024-03-31 00:00:00", "--param", "u_id=1", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert [r.month for r in sorted(rows, key=lambda r: r.month_start)] == ["01", "02", "03"]
