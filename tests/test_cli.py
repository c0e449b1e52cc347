"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from meterline.__main__ import jobs, main


def test_every_job_is_callable():
    registry = jobs()
    assert len(registry) == 69
    assert all(callable(f) for f in registry.values())


def test_run_writes_the_result(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "routes")
    assert main(["run", "top_routes", sf0001, "--output", out, "--show", "3"]) == 0
    assert "position" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 10
