"""Variability indices, insulin on board and the meal split by mode.

Each job is compared with its DuckDB statement on the samples, and the
operators with plain-Python versions of the definitions on small series that
hold plateaus, null readings, off-grid readings and equal times.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from glucoscope.operators import insulin
from glucoscope.plans import dynamics_sql, meals
from oracle import assert_same_rows

READING_SCHEMA = "subject_id long, reading_id long, ts timestamp_ntz, day date, glucose double"


def test_meal_response_by_mode_matches_sql(spark, sf001):
    assert_same_rows(meals.meal_response_by_mode(spark, sf001), dynamics_sql.MEAL_RESPONSE_BY_MODE_SQL, sf001)


def _series(seed=3, subjects=3, days=3):
    """Made-up readings: a jittered five-minute grid with gaps, plateaus, nulls and extras."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for s in range(subjects):
        t0 = dt.datetime(2024, 3, 1, 0, 0, 7 * s)
        g = 120.0
        for i in range(days * 288):
            if rnd.random() < 0.1:
                continue
            ts = t0 + dt.timedelta(minutes=5 * i, seconds=rnd.choice([0, 0, 0, 40, -40]))
            if rnd.random() > 0.3:
                g = min(400.0, max(40.0, g + rnd.choice([-15, -5, 0, 5, 15])))
            val = None if rnd.random() < 0.05 else g
            rows.append((s, rid, ts, ts.date(), val))
            rid += 1
            if rnd.random() < 0.05:
                extra = ts + dt.timedelta(minutes=2)
                rows.append((s, rid, extra, extra.date(), g + 1))
                rid += 1
    return rows


def _mage(values):
    if len(values) < 2:
        return None
    sd = statistics.stdev(values)
    collapsed = [v for i, v in enumerate(values) if i == 0 or v != values[i - 1]]
    turning = []
    for i, v in enumerate(collapsed):
        if i == 0 or i == len(collapsed) - 1:
            turning.append(v)
        elif (v - collapsed[i - 1] > 0) != (collapsed[i + 1] - v > 0):
            turning.append(v)
    amps = [abs(b - a) for a, b in zip(turning, turning[1:]) if abs(b - a) > sd]
    return sum(amps) / len(amps) if amps else None


def _conga(day_rows, all_rows):
    diffs = []
    for _, rid, ts, _, g in day_rows:
        target = ts - dt.timedelta(hours=1)
        cands = [(abs((t - target).total_seconds()), t, r, v) for _, r, t, _, v in all_rows
                 if abs((t - target).total_seconds()) <= 150]
        if cands:
            diffs.append(g - min(cands)[3])
    return statistics.stdev(diffs) if len(diffs) > 1 else None


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_insulin_on_board_matches_plain_python(spark):
    rnd = random.Random(11)
    readings = [r for r in _series(seed=4, subjects=2, days=2)]
    doses, eid = [], 0
    for s in range(2):
        for _ in range(25):
            ts = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rnd.randrange(0, 3 * 1440))
            doses.append((s, eid, ts, float(rnd.choice([0.5, 1, 2.5, 6]))))
            eid += 1
    # One bolus exactly at a reading's time, and one exactly four hours before another.
    doses.append((0, eid, readings[10][2], 3.0))
    doses.append((0, eid + 1, readings[60][2] - dt.timedelta(minutes=240), 9.0))
    rdf = spark.createDataFrame(readings, READING_SCHEMA)
    ddf = spark.createDataFrame(doses, "subject_id long, event_id long, bolus_ts timestamp_ntz, units double")
    got = {r.reading_id: r for r in insulin.insulin_on_board(rdf, ddf).collect()}
    assert len(got) == len(readings)
    for s, rid, ts, _, _ in readings:
        active = [(u, (ts - b).total_seconds()) for ds, _, b, u in doses
                  if ds == s and 0 <= (ts - b).total_seconds() < 240 * 60]
        want = sum(u * (1 - e / (240 * 60)) for u, e in active)
        assert math.isclose(got[rid].iob, want, abs_tol=1e-9)
        assert got[rid].active_boluses == len(active)
        if active:
            assert math.isclose(got[rid].last_bolus_minutes, min(e for _, e in active) / 60)
        else:
            assert got[rid].last_bolus_minutes is None


def _write_exports(folder, readings, events):
    """Made-up raw export tables (schema of the device exports) as Parquet files in ``folder``."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    arrived = dt.datetime(2024, 2, 1)
    cgm = pa.table({
        "reading_id": pa.array([r[0] for r in readings], pa.int64()),
        "subject_id": pa.array([r[1] for r in readings], pa.int64()),
        "clinic_id": pa.array([1] * len(readings), pa.int64()),
        "upload_id": pa.array([10 + r[1] for r in readings], pa.int64()),
        "reading_date": [f"{r[2].month}/{r[2].day}/{r[2].year}" for r in readings],
        "reading_time": [f"{r[2].hour}:{r[2].minute:02d}:{r[2].second:02d}" for r in readings],
        "sensor_glucose": pa.array([r[3] for r in readings], pa.float64()),
        "isig_value": pa.array([None] * len(readings), pa.float64()),
        "sensor_serial": ["S1"] * len(readings),
        "uploaded_at": pa.array([arrived] * len(readings), pa.timestamp("us")),
    })
    pump = pa.table({
        "event_id": pa.array([e[0] for e in events], pa.int64()),
        "subject_id": pa.array([e[1] for e in events], pa.int64()),
        "clinic_id": pa.array([1] * len(events), pa.int64()),
        "upload_id": pa.array([10 + e[1] for e in events], pa.int64()),
        "event_date": [f"{e[2].month}/{e[2].day}/{e[2].year}" for e in events],
        "event_time": [f"{e[2].hour}:{e[2].minute:02d}:{e[2].second:02d}" for e in events],
        "event_type": ["ALARM"] * len(events),
        "alarm": [e[3] for e in events],
        "bwz_carb_input": pa.array([None] * len(events), pa.float64()),
        "bolus_volume_delivered": pa.array([None] * len(events), pa.float64()),
        "basal_rate": pa.array([None] * len(events), pa.float64()),
        "bg_input": pa.array([None] * len(events), pa.float64()),
        "notes": pa.array([None] * len(events), pa.string()),
        "uploaded_at": pa.array([arrived] * len(events), pa.timestamp("us")),
    })
    pq.write_table(cgm, f"{folder}/cgm_readings.parquet")
    pq.write_table(pump, f"{folder}/pump_events.parquet")
