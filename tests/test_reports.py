"""Reports against their SQL twins, and the error bounds of the approximate ones."""

from __future__ import annotations

import os

import pytest

from glucoscope.plans import ingest, meals, reports, reports_sql
from oracle import assert_same_rows, duckdb_frame

EXACT = ["upload_reconciliation", "late_upload_report", "duplicate_lines_report", "clinic_upload_volume",
         "daily_glucose_stats", "sensor_wear_summary", "time_in_range_weekly", "top_hypo_subjects",
         "readings_time_order", "sensor_gap_report", "hypo_episodes", "alarm_summary", "daily_insulin_carbs",
         "marker_audit", "patient_directory", "sensor_session_quality", "glucose_rate_of_change"]


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_sql(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    assert_same_rows(getattr(reports, name)(spark, d), getattr(reports_sql, f"{name.upper()}_SQL"), d)


@pytest.mark.parametrize("name", ["cgm_ingest", "pump_ingest", "reading_validation", "report_csv_export"])
def test_ingest_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(ingest, name)(spark, sf001), getattr(reports_sql, f"{name.upper()}_SQL"), sf001)


def test_postprandial_matches_sql(spark, sf001):
    assert_same_rows(meals.postprandial_response(spark, sf001), reports_sql.POSTPRANDIAL_RESPONSE_SQL, sf001)


def _exact_rank_ok(values, q, got, tol_frac=0.01):
    """True when some rank of ``got`` among ``values`` is within tol of the exact quantile rank."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return lo - tol_frac * n - 1 <= target <= hi + tol_frac * n + 1


def test_glucose_profile_quantiles_are_within_one_percent_in_rank(spark, sf001):
    got = reports.glucose_profile_approx(spark, sf001).collect()
    readings = duckdb_frame(reports_sql.READINGS_TIME_ORDER_SQL, sf001)
    readings = readings[readings.glucose.notna()]
    readings["hour"] = readings.ts.dt.hour
    groups = {k: list(g.glucose) for k, g in readings.groupby(["subject_id", "hour"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.subject_id, r.hour)]
        assert r.valid == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _exact_rank_ok(vals, q, v)


def test_clinic_quantiles_and_distinct_counts(spark, sf001):
    q = reports.clinic_glucose_quantiles_approx(spark, sf001).collect()
    readings = duckdb_frame(reports_sql.READINGS_TIME_ORDER_SQL.replace(
        "SELECT subject_id, reading_id", "SELECT subject_id, clinic_id, reading_id"), sf001)
    assert q
    for r in q:
        vals = list(readings[(readings.clinic_id == r.clinic_id) & readings.glucose.notna()
                             & (readings.ts.dt.strftime("%Y-%m") == r.month.strftime("%Y-%m"))].glucose)
        assert r.valid == len(vals)
        for qq, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _exact_rank_ok(vals, qq, v)
    sensors = {(r.clinic_id, r.week): (r.sensors, r.subjects) for r in reports.distinct_sensors_approx(spark, sf001).collect()}
    want = duckdb_frame(f"""WITH {reports_sql.READINGS_CTE}
        SELECT clinic_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week,
               count(DISTINCT sensor_serial) AS sensors, count(DISTINCT subject_id) AS subjects
        FROM readings GROUP BY ALL""", sf001)
    assert len(sensors) == len(want)
    for r in want.itertuples():
        got_s, got_p = sensors[(r.clinic_id, r.week.date())]
        assert got_s == r.sensors and got_p == r.subjects  # small counts are exact
