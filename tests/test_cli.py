"""The command line lists jobs and runs one over an input folder."""

import os

from docpulse.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "popular_content" in listed and "live_event_ingest_job" in listed
    assert "train" not in jobs()


def test_runs_a_job_and_writes_it(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    assert main(["popular_sites", root, "--out", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["year_month", "site_id", "count"] and written.count() > 0
