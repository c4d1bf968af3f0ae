"""Device time parsing, NaN handling and deduplication of export lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import device_timestamp
from glucoscope.operators import ingest
from glucoscope.sources.tables import CGM_READINGS


def test_device_timestamp_accepts_both_styles_and_rejects_bad_text(spark):
    rows = [("2/3/2018", "1:02:03"), ("02/03/2018", "01:02:03"), ("2/30/2024", "1:00:00"),
            ("13/1/2024", "0:00:00"), ("1/1/24", "0:00:00"), ("garbage", "1:00:00"), ("1/1/2024", "24:00:00")]
    df = spark.createDataFrame(rows, "d string, t string").select(device_timestamp("d", "t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] == got[1] == dt.datetime(2018, 2, 3, 1, 2, 3)
    assert got[2:] == [None] * 5


def _raw(spark, rows):
    return spark.createDataFrame([Row(**r) for r in rows], CGM_READINGS)


def _line(reading_id, upload_id, uploaded_at, glucose=100.0, date="1/2/2024", time="0:05:00"):
    return dict(reading_id=reading_id, subject_id=1, clinic_id=1, upload_id=upload_id, reading_date=date,
                reading_time=time, sensor_glucose=glucose, isig_value=None, sensor_serial="S1",
                uploaded_at=uploaded_at)


def test_clean_readings_counts_copies_and_keeps_earliest_lineage(spark):
    t1, t2 = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)
    raw = _raw(spark, [
        _line(10, 200, t2), _line(10, 100, t2), _line(10, 100, t2),  # same file twice, then a re-send
        _line(10, 300, t1, date="01/02/2024", time="00:05:00"),      # earlier arrival, padded text
        _line(11, 100, t2, glucose=float("nan")),
        _line(12, 100, t2, date="2/31/2024"),                        # unparsable: quarantined
    ])
    clean = {r.reading_id: r for r in ingest.clean_readings(raw).collect()}
    assert set(clean) == {10, 11}
    assert clean[10].copies == 4 and clean[10].first_upload_id == 300 and clean[10].first_uploaded_at == t1
    assert clean[10].ts == dt.datetime(2024, 1, 2, 0, 5)
    assert clean[11].glucose is None
    bad = ingest.quarantine_bad_time(raw, "reading_date", "reading_time").collect()
    assert [(r.reading_id, r.reason) for r in bad] == [(12, "bad_time")]


def test_partials_merge_in_any_grouping_equals_full_rebuild(spark):
    t = [dt.datetime(2024, 1, d) for d in (5, 3, 4)]
    lines = [_line(1, 10 + i, t[i % 3], glucose=90.0 + (i % 2)) for i in range(6)] + [_line(2, 10, t[0])]
    lines = [dict(x, sensor_glucose=90.0) if x["reading_id"] == 1 else x for x in lines]
    raw = _raw(spark, lines)
    full = sorted(ingest.clean_readings(raw).collect())
    parts = [ingest.reading_partials(raw.filter(F.col("upload_id") == u)) for u in range(10, 16)]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    by_upload = ingest.merge_reading_partials(merged).select(*ingest.READING_COLUMNS)
    assert sorted(by_upload.collect()) == full


def test_the_first_copy_to_arrive_counts(spark):
    """Made-up copies that differ: the earliest upload wins in every order, also when its value is missing."""
    lines = [(1, 7, "2024-01-03", float("nan")), (1, 8, "2024-01-05", 167.0), (2, 9, "2024-01-04", 90.0), (2, 5, "2024-01-04", 80.0)]
    rows = spark.createDataFrame(lines, "reading_id long, upload_id long, uploaded_at string, sensor_glucose double").selectExpr(
        "reading_id", "upload_id", "cast(uploaded_at AS timestamp_ntz) AS uploaded_at", "sensor_glucose", "1L AS subject_id",
        "1L AS clinic_id", "'1/2/2024' AS reading_date", "'8:00:00' AS reading_time", "1.0D AS isig_value", "'s' AS sensor_serial")
    want = {1: (None, 7), 2: (80.0, 5)}
    value = lambda table: {r.reading_id: (r.glucose, r.first_upload_id) for r in table.collect()}
    for ascending in (True, False):
        assert value(ingest.clean_readings(rows.orderBy("uploaded_at", ascending=ascending))) == want
    parts = [ingest.reading_partials(rows.filter(rows.upload_id == i)) for i in (9, 8, 7, 5)]
    merged = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    assert value(ingest.merge_reading_partials(merged)) == want


def test_glucose_readings_pick_all_values_from_the_first_copy_at_once(spark):
    """Device lines made up for the test: a reading re-sent with other values, and one whose first copy has no time."""
    early, late = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 9)
    raw = spark.createDataFrame([
        (1, 7, 1, 20, "1/2/2024", "8:00:00", 120.0, None, None, late), (1, 7, 1, 10, "1/2/2024", "8:05:00", None, None, None, early),
        (2, 7, 1, 10, "bad", "8:00:00", 90.0, None, None, early), (2, 7, 1, 20, "1/2/2024", "8:10:00", 90.0, None, None, late),
    ], CGM_READINGS)
    got = ingest.glucose_readings(raw)
    assert got.collect() == ingest.readings(raw).select(got.columns).collect()
    assert [(r.reading_id, r.ts, r.glucose) for r in got.collect()] == [(1, dt.datetime(2024, 1, 2, 8, 5), None)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("min(") == 1
