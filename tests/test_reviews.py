"""Daily insulin, sensor accuracy and the anonymous release against their SQL twins."""

from __future__ import annotations

import pytest

from glucoscope.operators.pump_stats import total_daily_insulin
from glucoscope.plans import reports, reviews_sql
from oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
@pytest.mark.parametrize("name", ["total_daily_insulin", "sensor_accuracy_report"])
def test_review_matches_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, d), getattr(reviews_sql, f"{name.upper()}_SQL"), d, tol=1e-5)


def test_release_has_the_readings_and_one_pseudonym_a_subject(spark, odd_dir):
    released = reports.research_release(spark, odd_dir)
    assert_same_rows(released.drop("pseudonym"), reviews_sql.RESEARCH_RELEASE_SQL, odd_dir)
    subjects = duckdb_frame(f"WITH {reviews_sql.READINGS_CTE} SELECT count(*) AS n FROM readings GROUP BY subject_id", odd_dir)
    assert sorted(r["count"] for r in released.groupBy("pseudonym").count().collect()) == sorted(subjects.n)


def test_basal_is_split_at_midnight_and_the_higher_event_wins(spark):
    pump = spark.createDataFrame(
        [(1, 1, "2024-01-01 22:00:00", "BASAL", 9.0, None), (1, 2, "2024-01-01 22:00:00", "BASAL", 1.0, None),
         (1, 3, "2024-01-02 06:00:00", "BOLUS", None, 2.0), (1, 4, "2024-01-04 00:00:00", "BASAL", None, None)],
        "subject_id long, event_id long, at string, event_type string, basal_rate double, bolus double",
    ).selectExpr("*", "CAST(at AS timestamp_ntz) AS ts", "CAST(at AS date) AS day")
    rows = total_daily_insulin(pump).orderBy("day").collect()
    assert [(r.day.day, r.basal_hours, r.basal_units, r.bolus_units, r.total_units) for r in rows] == [
        (1, 2.0, 2.0, 0.0, 2.0), (2, 24.0, 24.0, 2.0, 26.0), (3, 24.0, 24.0, 0.0, 24.0), (4, 0.0, None, 0.0, None)]
