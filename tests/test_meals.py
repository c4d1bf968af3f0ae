"""Meal selection, the window range join, imputation order and features."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from glucoscope.operators import features, impute, meals
from glucoscope.plans import meals as meal_plans
from glucoscope.plans import meals_sql
from oracle import assert_same_rows

PUMP = "event_id long, subject_id long, ts timestamp_ntz, carbs double"


def _at(h, m=0, s=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s)


def test_isolated_meals_look_at_the_next_meal_only(spark):
    pump = spark.createDataFrame(
        [(1, 1, _at(8), 30.0), (2, 1, _at(10), 40.0), (3, 1, _at(11), 0.0), (4, 1, _at(12, 0, 1), 50.0),
         (5, 1, _at(13), 20.0), (6, 1, _at(14), None)], PUMP)
    got = sorted(r.event_id for r in meals.isolated_meals(meals.meal_events(pump)).collect())
    assert got == [2, 5]


def test_exactly_two_hours_is_not_isolated_and_gaps_cross_days(spark):
    pump = spark.createDataFrame(
        [(1, 1, _at(23, 0), 30.0), (2, 1, _at(1, 0, day=2), 30.0), (3, 1, _at(9, day=5), 10.0)], PUMP)
    gaps = {r.event_id: r for r in meals.event_gaps(meals.meal_events(pump)).collect()}
    assert gaps[1].gap_prev_seconds is None and gaps[1].gap_next_seconds == 7200
    assert gaps[2].gap_prev_seconds == 7200 and gaps[3].gap_next_seconds is None
    iso = sorted(r.event_id for r in meals.isolated_meals(meals.meal_events(pump)).collect())
    assert iso == [2, 3]


def test_window_join_is_half_open(spark):
    m = spark.createDataFrame([(1, 1, _at(12), 10.0)], PUMP)
    iso = meals.meal_events(m)
    times = [_at(11, 29, 59), _at(11, 30), _at(13, 59, 59), _at(14)]
    r = spark.createDataFrame([(i, 1, t, t.date(), 100.0) for i, t in enumerate(times)],
                              "reading_id long, subject_id long, ts timestamp_ntz, day date, glucose double")
    cells = meals.window_positions(meals.event_windows(iso, r))
    assert sorted((c.reading_id, c.pos) for c in cells.collect()) == [(1, 0), (2, 1)]


def test_window_crossing_midnight_and_shared_readings(spark):
    m = spark.createDataFrame([(1, 1, _at(23, 50), 10.0), (2, 1, _at(2, 0, day=2), 10.0)], PUMP)
    times = [_at(23, 40)] + [_at(0, 20 + 5 * i, day=2) for i in range(3)] + [_at(1, 40, day=2)]
    r = spark.createDataFrame([(i, 1, t, t.date(), 100.0) for i, t in enumerate(times)],
                              "reading_id long, subject_id long, ts timestamp_ntz, day date, glucose double")
    cells = meals.event_windows(meals.meal_events(m), r).collect()
    assert sorted((c.event_id, c.reading_id) for c in cells) == [
        (1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (2, 4)]


def test_sparsity_gates_use_the_shape_before_dropping(spark):
    cells = [(1, 100 + m, p, 100.0 if p < v else None)
             for m, v in enumerate([0, 7, 8]) for p in range(30)]
    df = spark.createDataFrame(cells, "subject_id long, event_id long, pos int, glucose double")
    shape = spark.createDataFrame([(1, 3, 30)], "subject_id long, n_meals long, width int")
    kept = {r.event_id for r in impute.usable_windows(df, shape).collect()}
    assert kept == {102}


def test_imputation_fills_across_meals_then_backward(spark):
    grid_values = [[None, 100, None], [10, None, 30], [None, None, 60], [40, 130, None]]
    usable = spark.createDataFrame(
        [(1, 10 + m, p, None if v is None else float(v)) for m, row in enumerate(grid_values) for p, v in enumerate(row)],
        "subject_id long, event_id long, pos int, glucose double")
    ml = spark.createDataFrame(
        [(1, 10 + m, _at(8 + 3 * m), _at(8 + 3 * m).date()) for m in range(4)],
        "subject_id long, event_id long, meal_ts timestamp_ntz, meal_day date")
    out = impute.imputed_windows(usable, usable.select("subject_id", "event_id").distinct(), ml)
    got = {(r.event_id, r.pos): r.glucose for r in out.collect()}
    want = [[100, 100, None], [10, 110, 30], [25, 120, 60], [40, 130, 60]]
    for m, row in enumerate(want):
        for p, v in enumerate(row):
            assert got[(10 + m, p)] == (pytest.approx(v) if v is not None else None)
    stats = {r.event_id: r for r in features.window_stats(out).collect()}
    assert stats[12].mean_glucose == pytest.approx(68.333333, abs=1e-6)
    assert stats[11].peak_ratio == pytest.approx(11.0)
    assert stats[13].peak_ratio == pytest.approx(3.25)


def test_a_kept_meal_stays_when_all_its_readings_lie_in_dropped_positions(spark):
    """Eight meals keep enough values; the last one's are where no other meal has any."""
    cells = [(1, m, p, 100.0 + m) for m in range(7) for p in range(6)] + [(1, 7, p, 90.0) for p in range(10, 16)]
    cells = spark.createDataFrame(cells, "subject_id long, event_id long, pos int, glucose double")
    shape = spark.createDataFrame([(1, 8, 16)], "subject_id long, n_meals long, width int")
    ml = spark.createDataFrame(
        [(1, m, _at(1 + 2 * m), _at(1 + 2 * m).date()) for m in range(8)], "subject_id long, event_id long, meal_ts timestamp_ntz, meal_day date")
    out = impute.imputed_windows(impute.usable_windows(cells, shape), impute.kept_meals(cells, shape), ml).collect()
    assert len(out) == 48
    assert {r.glucose for r in out if r.event_id == 7} == {106.0}


def test_carb_bins_are_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in (23, 23.5, 43, 63, 83, 103, 104)], "carbs double")
    assert [r.b for r in df.select(features.bin_amounts("carbs").alias("b")).collect()] == [0, 1, 1, 2, 3, 4, 5]


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(22.0, 5.0), (23.0, 5.0), (24.0, 5.0)], "x double, c double")
    out = [(r.x_z, r.c_z) for r in features.standardize(df, ["x", "c"]).orderBy("x").collect()]
    assert [round(a, 6) for a, _ in out] == [-1.224745, 0.0, 1.224745]
    assert [b for _, b in out] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("name", ["isolated_meals", "meal_gaps", "meal_windows", "window_shape", "usable_windows",
                                  "imputed_windows", "imputed_windows_by_time", "meal_features"])
def test_pipeline_matches_sql(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    assert_same_rows(getattr(meal_plans, name)(spark, d), getattr(meals_sql, f"{name.upper()}_SQL"), d)


def test_window_matrix_agrees_with_cells(spark, sf001):
    st = meal_plans.meal_stages(spark, sf001)
    mat = meals.window_matrix(st.isolated, st.cells, st.shape)
    exploded = mat.select("event_id", F.posexplode("values").alias("pos", "glucose")).filter("glucose IS NOT NULL")
    cells = st.cells.filter("glucose IS NOT NULL").select("event_id", "pos", "glucose")
    assert exploded.exceptAll(cells).count() == 0 and cells.exceptAll(exploded).count() == 0
    widths = mat.join(st.shape, "subject_id").filter(F.size("values") != F.col("width"))
    assert widths.count() == 0
    assert mat.count() == st.isolated.count()
