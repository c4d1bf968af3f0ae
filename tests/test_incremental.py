"""Upserts and streams: stop, restart, replay and lateness leave the same table as a rebuild."""

from __future__ import annotations

import contextlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from glucoscope.operators import ingest
from glucoscope.plans import incremental
from glucoscope.sources.tables import read_table
from glucoscope.streaming.merge_log import MergeLog
from glucoscope.streaming.upsert import pump_table, split_by_arrival


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_upsert_resumes_after_a_stop_and_equals_rebuild(spark, sf0001):
    state = os.path.join(_scratch("upsert"), "state")
    first = incremental.cgm_upsert_merge(spark, sf0001, state_dir=state, max_batches=2)
    assert first.count() > 0
    applied = MergeLog(spark, state).applied_units().count()
    resumed = incremental.cgm_upsert_merge(spark, sf0001, state_dir=state)
    rebuilt = ingest.clean_readings(read_table(spark, sf0001, "cgm_readings"))
    assert sorted(resumed.collect()) == sorted(rebuilt.collect())
    again = MergeLog(spark, state)
    assert again.applied_units().count() >= applied
    uploads = read_table(spark, sf0001, "cgm_readings").select("upload_id").distinct().count()
    assert again.applied_units().count() == uploads
    batches = len(again.batch_paths())
    incremental.cgm_upsert_merge(spark, sf0001, state_dir=state)
    assert len(MergeLog(spark, state).batch_paths()) == batches  # nothing left to apply


def test_replayed_batch_is_read_once(spark, sf0001):
    root = os.path.join(_scratch("replay"), "table")
    raw = read_table(spark, sf0001, "pump_events")
    table, log = pump_table(), MergeLog(spark, root)
    table.apply(log, "stream-000000000000", raw)
    table.apply(log, "stream-000000000000", raw)  # the same micro-batch committed twice
    got = table.current(log).select(*ingest.PUMP_COLUMNS)
    assert sorted(got.collect()) == sorted(ingest.clean_pump(raw).select(*ingest.PUMP_COLUMNS).collect())


def _land(spark, sf_dir, table, landing, parts=4):
    raw = read_table(spark, sf_dir, table)
    rank = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("uploaded_at", "upload_id"))
    staged = raw.withColumn("_part", rank)
    for p in range(parts, 0, -1):  # latest arrivals first: order must not matter
        staged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def test_each_arrival_window_reads_only_its_own_lines(spark, sf0001):
    raw = read_table(spark, sf0001, "pump_events")
    windows = split_by_arrival(raw)
    assert [w for w, _ in windows] == sorted({w for w, _ in windows}) and len(windows) > 1
    assert sum(lines.count() for _, lines in windows) == raw.count()
    for _, lines in windows:
        assert lines.columns == raw.columns
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(arrival_window" in plan
