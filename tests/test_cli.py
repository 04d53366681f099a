"""The command-line runner lists the jobs and stores a job's result."""

from __future__ import annotations

import os

from lodgelens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"top_neighborhoods", "review_stream_activity"} <= set(names) and "store_dir" not in names
    assert set(names) == set(available_jobs())


def test_writes_a_result(spark, data_root, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_neighborhoods", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
