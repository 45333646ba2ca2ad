"""The command-line runner lists the jobs and writes a job's result."""

import pytest
from ledgerlens.__main__ import main


def test_runs_a_job_and_writes_it(spark, sf_small, scratch):
    assert main(["high_risk_subcontractors", sf_small, f"{scratch}/out", "--format", "parquet"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["subcontractor_id", "total_invoices", "anomaly_count", "avg_anomaly_score"]


def test_rejects_unknown_jobs(sf_small, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf_small, f"{scratch}/out"])
