"""DuckDB statements that state the report, ingest and time-in-range results.

Independent checks of the Spark jobs, written literally from the definitions
(whole-subject windows, plain joins); suitable for sample data only.
"""

from __future__ import annotations

from pathlib import Path

from glucoscope.plans.meals_sql import _PARSE, MEALS_CTE, PUMP_CTE, READINGS_CTE


_HERE = Path(__file__).resolve().parent
TIME_IN_RANGE_REPORT_SQL = (_HERE / "time_in_range_report.sql").read_text()

_DAY_READINGS = f"""{READINGS_CTE},
r AS (SELECT *, CAST(ts AS DATE) AS day FROM readings)"""

UPLOAD_RECONCILIATION_SQL = """
WITH rc AS (SELECT upload_id, count(*) AS n FROM cgm_readings GROUP BY upload_id),
     pc AS (SELECT upload_id, count(*) AS n FROM pump_events GROUP BY upload_id),
     x AS (
  SELECT u.upload_id, u.subject_id, u.declared_readings, coalesce(rc.n, 0) AS received_readings,
         u.declared_readings - coalesce(rc.n, 0) AS missing_readings,
         u.declared_events, coalesce(pc.n, 0) AS received_events,
         u.declared_events - coalesce(pc.n, 0) AS missing_events, u.status AS reported_status
  FROM uploads u LEFT JOIN rc USING (upload_id) LEFT JOIN pc USING (upload_id)),
     y AS (
  SELECT *, CASE WHEN missing_readings = 0 AND missing_events = 0 THEN 'complete'
                 WHEN missing_readings > 0 OR missing_events > 0 THEN 'short' ELSE 'over' END AS verdict
  FROM x)
SELECT upload_id, subject_id, declared_readings, received_readings, missing_readings, declared_events,
       received_events, missing_events, verdict, reported_status,
       coalesce((reported_status = 'complete' AND verdict <> 'complete')
                OR (reported_status = 'truncated' AND verdict = 'complete'), false) AS status_wrong
FROM y"""

LATE_UPLOAD_REPORT_SQL = """
SELECT u.upload_id, u.subject_id, u.clinic_id,
       CAST(epoch(u.uploaded_at) - epoch(u.covers_until) AS BIGINT) AS lateness_seconds,
       epoch(u.uploaded_at) - epoch(u.covers_until) > 604800 AS late,
       EXISTS (SELECT 1 FROM uploads o WHERE o.subject_id = u.subject_id
               AND o.covers_until > u.covers_until AND o.uploaded_at < u.uploaded_at) AS overtaken,
       CAST(row_number() OVER (PARTITION BY u.subject_id ORDER BY u.covers_until, u.upload_id) AS INTEGER)
         AS rank_by_cover
FROM uploads u"""

DUPLICATE_LINES_REPORT_SQL = """
WITH per AS (SELECT upload_id, reading_id, count(*) AS n, min(uploaded_at) AS uploaded_at
             FROM cgm_readings GROUP BY upload_id, reading_id)
SELECT p.upload_id, CAST(sum(p.n) AS BIGINT) AS rows, count(*) AS distinct_readings,
       CAST(sum(p.n) - count(*) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM per q WHERE q.reading_id = p.reading_id
           AND (q.uploaded_at < p.uploaded_at OR (q.uploaded_at = p.uploaded_at AND q.upload_id < p.upload_id))))
         AS resent
FROM per p GROUP BY p.upload_id"""

CLINIC_UPLOAD_VOLUME_SQL = """
WITH rc AS (SELECT upload_id, count(*) AS n FROM cgm_readings GROUP BY upload_id)
SELECT u.clinic_id, CAST(u.uploaded_at AS DATE) AS arrival_day, count(*) AS uploads,
       CAST(coalesce(sum(rc.n), 0) AS BIGINT) AS reading_rows,
       count(*) FILTER (WHERE epoch(u.uploaded_at) - epoch(u.covers_until) > 604800) AS late_uploads,
       100.0 * count(*) FILTER (WHERE epoch(u.uploaded_at) - epoch(u.covers_until) > 604800) / count(*)
         AS late_pct
FROM uploads u LEFT JOIN rc USING (upload_id)
GROUP BY u.clinic_id, CAST(u.uploaded_at AS DATE)"""

DAILY_GLUCOSE_STATS_SQL = f"""WITH {_DAY_READINGS}
SELECT subject_id, day, count(glucose) AS valid, avg(glucose) AS mean, stddev_pop(glucose) AS sd,
       100.0 * stddev_pop(glucose) / nullif(avg(glucose), 0) AS cv, min(glucose) AS min, max(glucose) AS max
FROM r GROUP BY subject_id, day"""

SENSOR_WEAR_SUMMARY_SQL = f"""WITH {_DAY_READINGS},
daily AS (SELECT subject_id, day, count(glucose) AS v, count(*) - count(glucose) AS nulls
          FROM r GROUP BY subject_id, day)
SELECT d.subject_id, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS span_days, CAST(sum(v) AS BIGINT) AS valid,
       100.0 * sum(v) / (288 * (max(day) - min(day) + 1)) AS wear_pct,
       (SELECT count(DISTINCT sensor_serial) FROM r WHERE r.subject_id = d.subject_id) AS sensors,
       count(*) FILTER (WHERE v >= 231 AND nulls = 0) AS complete_days
FROM daily d GROUP BY d.subject_id"""

SENSOR_SESSION_QUALITY_SQL = f"""WITH {_DAY_READINGS},
s AS (SELECT *, lag(glucose IS NOT NULL) OVER (PARTITION BY subject_id, sensor_serial ORDER BY ts, reading_id) AS pv
      FROM r WHERE sensor_serial IS NOT NULL)
SELECT subject_id, sensor_serial, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch(max(ts)) - epoch(min(ts))) / 86400.0 AS days_worn,
       count(*) AS readings, count(glucose) AS valid, 100.0 * count(glucose) / count(*) AS valid_pct,
       (epoch(min(ts) FILTER (WHERE glucose IS NOT NULL)) - epoch(min(ts))) / 60.0 AS warmup_minutes,
       count(*) FILTER (WHERE glucose IS NULL AND (pv IS NULL OR pv)) AS null_runs,
       100.0 * count(*) FILTER (WHERE glucose BETWEEN 70 AND 180) / nullif(count(glucose), 0) AS in_range_pct,
       avg(glucose) AS mean_glucose
FROM s GROUP BY subject_id, sensor_serial"""

GLUCOSE_RATE_OF_CHANGE_SQL = f"""WITH {_DAY_READINGS},
v AS (SELECT subject_id, day, ts, glucose,
             lag(ts) OVER w AS pts, lag(glucose) OVER w AS pg
      FROM r WHERE glucose IS NOT NULL
      WINDOW w AS (PARTITION BY subject_id ORDER BY ts, reading_id)),
p AS (SELECT subject_id, day, (glucose - pg) / ((epoch(ts) - epoch(pts)) / 60.0) AS rate FROM v
      WHERE pts IS NOT NULL AND epoch(ts) - epoch(pts) > 0 AND epoch(ts) - epoch(pts) <= 600)
SELECT subject_id, day, count(*) AS pairs,
       count(*) FILTER (WHERE rate > 2) AS fast_rise,
       count(*) FILTER (WHERE rate > 1 AND rate <= 2) AS rise,
       count(*) FILTER (WHERE rate >= -1 AND rate <= 1) AS steady,
       count(*) FILTER (WHERE rate >= -2 AND rate < -1) AS fall,
       count(*) FILTER (WHERE rate < -2) AS fast_fall,
       max(rate) AS max_rise_rate, min(rate) AS max_fall_rate
FROM p GROUP BY subject_id, day"""

TIME_IN_RANGE_WEEKLY_SQL = f"""WITH {_DAY_READINGS}
SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week, count(glucose) AS valid,
       100.0 * count(*) FILTER (WHERE glucose BETWEEN 70 AND 180) / nullif(count(glucose), 0) AS in_range_pct,
       100.0 * count(*) FILTER (WHERE glucose < 70) / nullif(count(glucose), 0) AS below_pct,
       100.0 * count(*) FILTER (WHERE glucose > 180) / nullif(count(glucose), 0) AS above_pct,
       100.0 * count(glucose) / 2016 AS coverage_pct
FROM r GROUP BY subject_id, CAST(date_trunc('week', day) AS DATE)"""

TOP_HYPO_SUBJECTS_SQL = f"""WITH {READINGS_CTE},
per AS (SELECT r.subject_id, p.clinic_id, count(glucose) AS valid,
               100.0 * count(*) FILTER (WHERE glucose < 70) / count(glucose) AS low_pct
        FROM readings r JOIN patients p ON p.subject_id = r.subject_id
        GROUP BY r.subject_id, p.clinic_id HAVING count(glucose) > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY clinic_id ORDER BY low_pct DESC, subject_id)
                          AS INTEGER) AS rank FROM per)
SELECT clinic_id, rank, subject_id, valid, low_pct FROM ranked WHERE rank <= 5"""

READINGS_TIME_ORDER_SQL = f"""WITH {READINGS_CTE}
SELECT subject_id, reading_id, ts, glucose,
       row_number() OVER (PARTITION BY subject_id ORDER BY ts, reading_id) - 1 AS seq
FROM readings"""

SENSOR_GAP_REPORT_SQL = f"""WITH {READINGS_CTE},
v AS (SELECT subject_id, ts, lead(ts) OVER (PARTITION BY subject_id ORDER BY ts, reading_id) AS nxt
      FROM readings WHERE glucose IS NOT NULL),
g AS (SELECT subject_id, ts AS gap_start, nxt AS gap_end,
             CAST(epoch(nxt) - epoch(ts) AS BIGINT) AS gap_seconds
      FROM v WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(ts) > 900)
SELECT g.*, (SELECT count(*) FROM readings x WHERE x.subject_id = g.subject_id AND x.glucose IS NULL
             AND x.ts > g.gap_start AND x.ts < g.gap_end) AS null_rows
FROM g"""

HYPO_EPISODES_SQL = f"""WITH {READINGS_CTE},
o AS (SELECT *, coalesce(glucose < 54, false) AS low,
             lag(ts) OVER w AS pts, lag(coalesce(glucose < 54, false)) OVER w AS plow
      FROM readings WINDOW w AS (PARTITION BY subject_id ORDER BY ts, reading_id)),
s AS (SELECT *, CASE WHEN low AND NOT (coalesce(plow, false) AND epoch(ts) - epoch(pts) <= 600)
                     THEN 1 ELSE 0 END AS start FROM o),
n AS (SELECT *, sum(start) OVER (PARTITION BY subject_id ORDER BY ts, reading_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT subject_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, min(glucose) AS nadir
FROM n WHERE low GROUP BY subject_id, run
HAVING epoch(max(ts)) - epoch(min(ts)) >= 900"""

ALARM_SUMMARY_SQL = f"""WITH {PUMP_CTE}
SELECT subject_id, CAST(date_trunc('month', ts) AS DATE) AS month,
       upper(regexp_replace(trim(alarm), '\\s+', ' ', 'g')) AS alarm_kind, count(DISTINCT event_id) AS alarms
FROM pump WHERE alarm IS NOT NULL GROUP BY ALL"""

DAILY_INSULIN_CARBS_SQL = f"""WITH {PUMP_CTE}
SELECT subject_id, CAST(ts AS DATE) AS day,
       coalesce(sum(carbs) FILTER (WHERE carbs > 0), 0.0) AS carbs,
       count(*) FILTER (WHERE carbs > 0) AS meals, coalesce(sum(bolus), 0.0) AS bolus_units,
       count(*) FILTER (WHERE carbs = 0) AS corrections, avg(bg_input) AS mean_bg
FROM pump GROUP BY subject_id, CAST(ts AS DATE)"""

MARKER_AUDIT_SQL = f"""WITH {PUMP_CTE},
m AS (SELECT subject_id,
        count(DISTINCT event_id) FILTER (WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF') AS exact_markers,
        count(DISTINCT event_id) FILTER (WHERE alarm <> 'AUTO MODE ACTIVE PLGM OFF'
                                         AND upper(trim(alarm)) = 'AUTO MODE ACTIVE PLGM OFF') AS lookalikes,
        min(ts) FILTER (WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF') AS fe,
        min(ts) FILTER (WHERE alarm <> 'AUTO MODE ACTIVE PLGM OFF'
                        AND upper(trim(alarm)) = 'AUTO MODE ACTIVE PLGM OFF') AS fl
      FROM pump GROUP BY subject_id)
SELECT p.subject_id, coalesce(m.exact_markers, 0) AS exact_markers, coalesce(m.lookalikes, 0) AS lookalikes,
       coalesce(m.fl < m.fe OR (coalesce(m.lookalikes, 0) > 0 AND m.fe IS NULL), false)
         AS first_lookalike_before_switch,
       CASE WHEN coalesce(m.exact_markers, 0) = 0 THEN 'no_marker'
            WHEN coalesce(m.lookalikes, 0) > 0 THEN 'ambiguous' ELSE 'ok' END AS status
FROM patients p LEFT JOIN m USING (subject_id)"""

PATIENT_DIRECTORY_SQL = """
SELECT p.subject_id, p.clinic_id, trim(c.clinic_name) AS clinic_name, c.country,
       CASE WHEN upper(trim(p.sex)) IN ('F', 'M', 'X') THEN upper(trim(p.sex)) END AS sex,
       CASE WHEN replace(upper(trim(p.diabetes_type)), ' ', '') IN ('T1', 'TYPE1') THEN 'T1'
            WHEN replace(upper(trim(p.diabetes_type)), ' ', '') IN ('T2', 'TYPE2') THEN 'T2'
            WHEN replace(upper(trim(p.diabetes_type)), ' ', '') = 'LADA' THEN 'LADA' END AS diabetes_type,
       upper(trim(p.pump_model)) AS pump_model, upper(trim(p.sensor_model)) AS sensor_model, p.birth_year
FROM patients p LEFT JOIN clinics c USING (clinic_id)"""

POSTPRANDIAL_RESPONSE_SQL = f"""WITH {MEALS_CTE},
{READINGS_CTE},
pre AS (SELECT i.event_id, arg_max(r.glucose, (r.ts, r.reading_id)) AS baseline
        FROM isolated i JOIN readings r ON r.subject_id = i.subject_id AND r.glucose IS NOT NULL
         AND r.ts >= i.meal_ts - INTERVAL 30 MINUTE AND r.ts <= i.meal_ts GROUP BY i.event_id),
post AS (SELECT i.event_id, max(r.glucose) AS peak, arg_min(r.ts, (-r.glucose, r.ts)) AS peak_ts, i.meal_ts
         FROM isolated i JOIN readings r ON r.subject_id = i.subject_id AND r.glucose IS NOT NULL
          AND r.ts > i.meal_ts AND r.ts <= i.meal_ts + INTERVAL 120 MINUTE GROUP BY i.event_id, i.meal_ts)
SELECT i.subject_id, i.event_id, i.carbs, pre.baseline, post.peak,
       (epoch(post.peak_ts) - epoch(i.meal_ts)) / 60.0 AS peak_minutes, post.peak - pre.baseline AS rise
FROM isolated i LEFT JOIN pre USING (event_id) LEFT JOIN post USING (event_id)"""

CGM_INGEST_SQL = f"""
SELECT reading_id, max(subject_id) AS subject_id, max(clinic_id) AS clinic_id,
       max({_PARSE.format(d='reading_date', t='reading_time')}) AS ts,
       max(CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END) AS glucose,
       max(CASE WHEN isnan(isig_value) THEN NULL ELSE isig_value END) AS isig,
       max(sensor_serial) AS sensor_serial,
       arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload_id,
       min(uploaded_at) AS first_uploaded_at, count(*) AS copies
FROM cgm_readings GROUP BY reading_id
HAVING max({_PARSE.format(d='reading_date', t='reading_time')}) IS NOT NULL"""

PUMP_INGEST_SQL = f"""
SELECT event_id, max(subject_id) AS subject_id, max(clinic_id) AS clinic_id,
       max({_PARSE.format(d='event_date', t='event_time')}) AS ts,
       max(event_type) AS event_type, max(alarm) AS alarm,
       max(CASE WHEN isnan(bwz_carb_input) THEN NULL ELSE bwz_carb_input END) AS carbs,
       max(CASE WHEN isnan(bolus_volume_delivered) THEN NULL ELSE bolus_volume_delivered END) AS bolus,
       max(CASE WHEN isnan(basal_rate) THEN NULL ELSE basal_rate END) AS basal_rate,
       max(CASE WHEN isnan(bg_input) THEN NULL ELSE bg_input END) AS bg_input,
       max(notes) AS notes, arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload_id, count(*) AS copies
FROM pump_events GROUP BY event_id
HAVING max({_PARSE.format(d='event_date', t='event_time')}) IS NOT NULL"""

READING_VALIDATION_SQL = f"""
WITH c AS (
  SELECT r.reading_id, r.upload_id,
         CASE WHEN {_PARSE.format(d='r.reading_date', t='r.reading_time')} IS NULL THEN 'bad_time'
              WHEN isnan(r.sensor_glucose) THEN 'nan_glucose'
              WHEN r.sensor_glucose < 40 OR r.sensor_glucose > 400 THEN 'out_of_range'
              WHEN r.subject_id NOT IN (SELECT subject_id FROM patients) THEN 'unknown_subject'
              WHEN r.upload_id NOT IN (SELECT upload_id FROM uploads) THEN 'unknown_upload' END AS reason
  FROM cgm_readings r)
SELECT reading_id, upload_id, min(reason) AS reason, count(*) AS n
FROM c WHERE reason IS NOT NULL GROUP BY reading_id, upload_id"""

_SPLIT_CTE = f"""{_DAY_READINGS},
{PUMP_CTE},
switches AS (SELECT subject_id, min(ts) AS switch_ts, count(DISTINCT event_id) AS marker_events FROM pump
             WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF' GROUP BY subject_id),
kept AS (SELECT * FROM r WHERE (subject_id, day) NOT IN
           (SELECT (subject_id, day) FROM r WHERE glucose IS NULL)),
split AS (SELECT k.*, CASE WHEN k.ts >= s.switch_ts THEN 'auto' ELSE 'manual' END AS mode
          FROM kept k JOIN switches s USING (subject_id))"""

DAY_COMPLETENESS_SQL = f"""WITH {_DAY_READINGS}
SELECT subject_id, day, count(*) AS readings, count(*) - count(glucose) AS null_readings,
       count(*) = count(glucose) AS complete
FROM r GROUP BY subject_id, day"""

AUTO_MODE_SWITCH_TIMES_SQL = f"""WITH {_SPLIT_CTE}
SELECT subject_id, switch_ts, marker_events FROM switches"""

MODE_SPLIT_READINGS_SQL = f"""WITH {_SPLIT_CTE}
SELECT r.reading_id, r.subject_id, r.ts, r.glucose,
       CASE WHEN r.ts >= s.switch_ts THEN 'auto' ELSE 'manual' END AS mode
FROM r JOIN switches s USING (subject_id)"""

DAILY_COVERAGE_SQL = f"""WITH {_SPLIT_CTE}
SELECT subject_id, mode, day, count(*) AS readings, count(*) >= 231 AS covered
FROM split GROUP BY subject_id, mode, day"""

_SEGMENTS = {"overnight": "hour(ts) < 6", "daytime": "hour(ts) >= 6", "wholeday": "true"}
_BANDS = {
    "hyper": "glucose > 180", "hyper_critical": "glucose > 250", "in_range": "glucose BETWEEN 70 AND 180",
    "in_range_secondary": "glucose BETWEEN 70 AND 150", "hypo_l1": "glucose < 70", "hypo_l2": "glucose < 54",
}
_CELLS = " UNION ALL ".join(
    f"SELECT subject_id, mode, day, '{s}' AS segment, '{b}' AS band, "
    f"count(*) FILTER (WHERE {sp} AND {bp}) AS n FROM covered GROUP BY subject_id, mode, day"
    for s, sp in _SEGMENTS.items() for b, bp in _BANDS.items()
)
_DAILY_CTE = f"""{_SPLIT_CTE},
covered AS (SELECT * FROM split WHERE (subject_id, mode, day) IN
              (SELECT (subject_id, mode, day) FROM split GROUP BY subject_id, mode, day HAVING count(*) >= 231)),
daily AS ({_CELLS})"""

DAILY_TIME_IN_BAND_SQL = f"""WITH {_DAILY_CTE}
SELECT subject_id, mode, day, segment, band, n, n / 288.0 * 100 AS pct FROM daily"""

MEAN_TIME_IN_BAND_SQL = f"""WITH {_DAILY_CTE}
SELECT subject_id, mode, segment, band,
       avg(CASE WHEN n > 0 THEN n / 288.0 * 100 END) AS pct_hit, avg(n / 288.0 * 100) AS pct_all,
       count(*) AS days, count(*) FILTER (WHERE n > 0) AS hit_days
FROM daily GROUP BY subject_id, mode, segment, band"""

_REPORT_CTE = f"report AS ({TIME_IN_RANGE_REPORT_SQL})"

SWITCH_EFFECT_SUMMARY_SQL = f"""WITH {_REPORT_CTE}
SELECT subject_id,
       max(wholeday_in_range) FILTER (WHERE mode = 'manual') AS in_range_manual,
       max(wholeday_in_range) FILTER (WHERE mode = 'auto') AS in_range_auto,
       max(wholeday_in_range) FILTER (WHERE mode = 'auto') - max(wholeday_in_range) FILTER (WHERE mode = 'manual')
         AS delta_in_range,
       max(wholeday_hypo_l1) FILTER (WHERE mode = 'manual') AS hypo_manual,
       max(wholeday_hypo_l1) FILTER (WHERE mode = 'auto') AS hypo_auto,
       max(wholeday_hypo_l1) FILTER (WHERE mode = 'auto') - max(wholeday_hypo_l1) FILTER (WHERE mode = 'manual')
         AS delta_hypo
FROM report GROUP BY subject_id"""

COHORT_TIME_IN_RANGE_SQL = f"""WITH {_REPORT_CTE},
people AS ({PATIENT_DIRECTORY_SQL})
SELECT coalesce(p.diabetes_type, 'unknown') AS diabetes_type, r.mode, count(r.wholeday_in_range) AS subjects,
       avg(r.wholeday_in_range) AS mean_in_range, avg(r.wholeday_hypo_l1) AS mean_hypo_l1
FROM report r JOIN people p USING (subject_id) GROUP BY ALL"""

CLINIC_TIME_IN_RANGE_SQL = f"""WITH {_REPORT_CTE},
per AS (SELECT p.clinic_id, r.mode, count(r.wholeday_in_range) AS subjects,
               avg(r.wholeday_in_range) AS mean_in_range, min(r.wholeday_in_range) AS min_in_range,
               max(r.wholeday_in_range) AS max_in_range
        FROM report r JOIN patients p USING (subject_id) GROUP BY ALL)
SELECT c.clinic_id, trim(c.clinic_name) AS clinic_name, m.mode, coalesce(per.subjects, 0) AS subjects,
       per.mean_in_range, per.min_in_range, per.max_in_range
FROM clinics c CROSS JOIN (VALUES ('manual'), ('auto')) m(mode)
LEFT JOIN per ON per.clinic_id = c.clinic_id AND per.mode = m.mode"""

REPORT_CSV_EXPORT_SQL = f"""WITH {_REPORT_CTE}
SELECT row_number() OVER (ORDER BY subject_id, CASE WHEN mode = 'manual' THEN 0 ELSE 1 END) AS line_no, *
FROM report"""

CGM_DAILY_COUNTS_SQL = f"""
WITH p AS (
  SELECT subject_id, reading_id, uploaded_at, sensor_glucose,
         {_PARSE.format(d='reading_date', t='reading_time')} AS ts
  FROM cgm_readings)
SELECT subject_id, CAST(ts AS DATE) AS day, count(DISTINCT reading_id) AS readings,
       count(DISTINCT reading_id) FILTER (WHERE sensor_glucose IS NULL OR isnan(sensor_glucose)) AS null_readings,
       min(ts) AS first_ts, max(ts) AS last_ts, max(uploaded_at) AS last_arrival
FROM p WHERE ts IS NOT NULL GROUP BY subject_id, CAST(ts AS DATE)"""
