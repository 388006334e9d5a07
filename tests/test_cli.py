"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os

from conftest import folder
from leadforge.__main__ import main


def test_runs_a_job_to_csv(spark, data_dir, scratch):
    out = os.path.join(scratch, "segments")
    main(["segment_counts", folder(data_dir, "sf0.001"), out, "--format", "csv"])
    rows = spark.read.option("header", True).csv(out).collect()
    assert sorted(r.segment for r in rows) == ["new", "old_high", "old_low"]
