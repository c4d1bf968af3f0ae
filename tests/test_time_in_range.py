"""Time-in-range: band and segment rules, the day gates, and the report against its SQL twin."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from glucoscope.plans import reports_sql, time_in_range
from oracle import assert_same_rows

READINGS = "reading_id long, subject_id long, ts timestamp_ntz, day date, glucose double"


def _day(start: dt.datetime, values, subject=1, first_id=0):
    out = []
    for i, g in enumerate(values):
        ts = start + dt.timedelta(minutes=5 * i)
        out.append((first_id + i, subject, ts, ts.date(), g))
    return out


def test_daily_band_laws(spark, sf001):
    covered = time_in_range.covered_band_counts(
        time_in_range.load_readings(spark, sf001), time_in_range.load_switches(spark, sf001))
    total = F.col("wholeday_hypo_l1") + F.col("wholeday_in_range") + F.col("wholeday_hyper")
    assert covered.count() > 0
    assert covered.filter(total != F.col("readings")).count() == 0
    daily = time_in_range.daily_time_in_band(spark, sf001)
    seg = daily.groupBy("subject_id", "mode", "day", "band").pivot("segment").agg(F.first("n"))
    assert seg.filter(F.col("overnight") + F.col("daytime") != F.col("wholeday")).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, sample):
    d = os.path.join(data_root, sample)
    assert_same_rows(time_in_range.time_in_range_report(spark, d), reports_sql.TIME_IN_RANGE_REPORT_SQL, d)


@pytest.mark.parametrize("name", ["day_completeness", "daily_coverage", "mean_time_in_band", "mode_split_readings",
                                  "auto_mode_switch_times", "switch_effect_summary", "cohort_time_in_range",
                                  "clinic_time_in_range"])
def test_stages_match_sql(spark, sf001, name):
    assert_same_rows(getattr(time_in_range, name)(spark, sf001), getattr(reports_sql, f"{name.upper()}_SQL"), sf001)
