"""Physical plans of the main jobs: no Python UDF, no cartesian product, pushed-down scans."""

from __future__ import annotations

from glucoscope.operators import ingest
from glucoscope.plans import meals, time_in_range
from glucoscope.sources.tables import read_pump_raw, read_readings_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(time_in_range.time_in_range_frame(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "FileScan parquet" in plan


def test_window_join_plan_is_an_equi_join_on_the_bucket(spark, sf001):
    st = meals.meal_stages(spark, sf001, materialise=False)
    plan = _plan(st.cells)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "_bucket" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from glucoscope.plans import reports
    plan = _plan(reports.daily_glucose_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    # upload_id and uploaded_at are read: they tell which copy of a line arrived first.
    for unused in ("isig_value", "sensor_serial", "clinic_id"):
        assert unused not in scan


def test_device_lines_are_shuffled_once_and_as_they_are(spark, sf001):
    readings = read_readings_raw(spark, sf001)
    for df in (ingest.clean_readings(readings), ingest.glucose_readings(readings), ingest.clean_pump(read_pump_raw(spark, sf001))):
        before, *after = _plan(df).split("Exchange")
        assert len(after) == 1 and "Aggregate" in before and "Aggregate" not in after[0]
