"""The command line entry lists the jobs and runs one of them."""

from __future__ import annotations

import os

from ledgerflow.__main__ import jobs, main


def test_jobs_cover_the_plans():
    names = jobs()
    assert {"diff_status", "monthly_report", "replay_requests", "reservation_stream_run",
            "domain_constraints"} <= set(names)


def test_run_writes_the_result(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "best")
    assert main(["best_customer_per_nation", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "diff_status" in capsys.readouterr().out
