"""Merging the view archive's files: same rows, few files, safe to break off and to repeat."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import as_multiset, spark_rows
from meterline.plans import monitors
from meterline.streaming.archive import archive_views, archived_views
from meterline.streaming.archive_files import files_by_date, last_finished_batch, merge_files, stored_views
from meterline.streaming.runner import StreamRun


@pytest.fixture()
def archive(spark, odd_dir, scratch):
    """An archive of two thirds of the messages in three micro-batches, and a way to deliver the rest."""
    run = StreamRun(os.path.join(scratch, "views"), os.path.join(scratch, "checkpoint"))
    parts = spark.read.parquet(os.path.join(odd_dir, "news_messages.parquet")).withColumn("third", F.pmod(F.col("offset"), F.lit(3)))
    landing = os.path.join(scratch, "messages")

    def deliver(condition: str):
        parts.where(condition).drop("third").repartition(3).write.mode("append").parquet(landing)
        stream = monitors.message_stream(spark, path=landing, max_files_per_trigger=1)
        return archive_views(stream, run, os.path.join(scratch, "quarantine"))

    deliver("third < 2")
    return run, deliver


def test_merging_keeps_rows_and_the_stream_goes_on(spark, odd_dir, archive):
    run, deliver = archive
    rows = as_multiset(spark_rows(archived_views(spark, run)))
    merged = merge_files(spark, run).collect()
    assert as_multiset(spark_rows(archived_views(spark, run))) == rows
    assert sum(r["views"] for r in merged) == len(rows)
    assert all(r["files_after"] == 1 for r in merged) and max(r["files_before"] for r in merged) >= 3
    again = merge_files(spark, run).collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in again)

    everything = as_multiset(spark_rows(monitors.views_batch(spark, odd_dir)))
    assert as_multiset(spark_rows(deliver("third = 2"))) == everything
    assert all(r["files_after"] == 1 for r in merge_files(spark, run).collect())
    assert as_multiset(spark_rows(archived_views(spark, run))) == everything


@pytest.mark.parametrize("failing_write", ["merge=", "/log"])
def test_a_merge_that_breaks_off_changes_nothing(spark, archive, monkeypatch, failing_write):
    run, _ = archive
    rows = as_multiset(spark_rows(archived_views(spark, run)))
    write = DataFrameWriter.parquet

    def breaks(self, path, *args, **kwargs):
        if "merge=" in path and failing_write == "merge=":
            write(self, path, *args, **kwargs)
            raise OSError("made up for the test")
        if path.endswith("/log") and failing_write == "/log" and os.path.exists(path):
            raise OSError("made up for the test")
        return write(self, path, *args, **kwargs)

    archived_views(spark, run)
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", breaks)
        with pytest.raises(OSError):
            merge_files(spark, run)
    assert as_multiset(spark_rows(archived_views(spark, run))) == rows
    assert sum(r["views"] for r in merge_files(spark, run).collect()) == len(rows)
    assert as_multiset(spark_rows(archived_views(spark, run))) == rows


def test_large_dates_keep_a_file_per_started_size(spark, archive):
    run, _ = archive
    # Adaptive execution would put parts this small into one task, hence into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = as_multiset(spark_rows(archived_views(spark, run)))
    size = 40_000
    try:
        merge_files(spark, run, file_bytes=size)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = files_by_date(stored_views(spark, run, last_finished_batch(spark, run))).collect()
    assert all(r["files"] <= -(-r["bytes"] // size) for r in found) and max(r["files"] for r in found) > 1
    assert as_multiset(spark_rows(archived_views(spark, run))) == rows


def test_views_are_not_shuffled_by_date_to_be_compared_or_merged(spark, archive, monkeypatch):
    run, deliver = archive
    write, plans = DataFrameWriter.parquet, {}

    def noted(self, path, *args, **kwargs):
        plans["merge" if "merge=" in path else path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    deliver("third = 2")
    merge_files(spark, run)
    batches = [plan for path, plan in plans.items() if path.startswith(f"{run.table}/")]
    assert batches and "view_id" in batches[0]
    assert not any("SortMergeJoin [event_date" in plan for plan in [*batches, plans["merge"]])
