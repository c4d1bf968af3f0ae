"""DuckDB statements that state the results of the dynamics jobs and the meal split by mode.

Independent checks for tests: plain range joins and whole-day windows, written
from the definitions rather than from the Spark plans.
"""

from __future__ import annotations

from glucoscope.plans.meals_sql import MEAL_FEATURES_SQL, PUMP_CTE, READINGS_CTE
from glucoscope.plans.reports_sql import HYPO_EPISODES_SQL, POSTPRANDIAL_RESPONSE_SQL

_DAY = "PARTITION BY subject_id, day ORDER BY ts, reading_id"

GLUCOSE_VARIABILITY_INDICES_SQL = f"""WITH {READINGS_CTE},
v AS (SELECT subject_id, reading_id, ts, CAST(ts AS DATE) AS day, glucose, epoch(ts) AS s
      FROM readings WHERE glucose IS NOT NULL),
basic AS (SELECT subject_id, day, count(*) AS readings, avg(glucose) AS mean_glucose,
                 stddev_samp(glucose) AS sd_glucose FROM v GROUP BY subject_id, day),
partner AS (
  SELECT a.subject_id, a.day, a.reading_id, a.glucose,
         arg_min(b.glucose, abs(b.s - (a.s - 3600)) * 1e12 + b.s) AS pg
  FROM v a JOIN v b ON a.subject_id = b.subject_id AND abs(b.s - (a.s - 3600)) <= 150
  GROUP BY a.subject_id, a.day, a.reading_id, a.glucose),
conga AS (SELECT subject_id, day, stddev_samp(glucose - pg) AS conga1 FROM partner GROUP BY subject_id, day),
sd AS (SELECT *, stddev_samp(glucose) OVER (PARTITION BY subject_id, day) AS sd FROM v),
collapsed AS (SELECT * FROM (SELECT *, lag(glucose) OVER ({_DAY}) AS prev FROM sd)
              WHERE prev IS NULL OR glucose <> prev),
turning AS (SELECT * FROM (SELECT *, sign(glucose - lag(glucose) OVER ({_DAY})) AS din,
                                  sign(lead(glucose) OVER ({_DAY}) - glucose) AS dout FROM collapsed)
            WHERE din IS NULL OR dout IS NULL OR din <> dout),
amps AS (SELECT subject_id, day, sd, abs(glucose - lag(glucose) OVER ({_DAY})) AS amp FROM turning),
mage AS (SELECT subject_id, day, avg(CASE WHEN amp > sd THEN amp END) AS mage FROM amps GROUP BY subject_id, day)
SELECT b.subject_id, b.day, b.readings, b.mean_glucose, b.sd_glucose,
       b.sd_glucose / nullif(b.mean_glucose, 0) * 100 AS cv_percent,
       3.31 + 0.02392 * b.mean_glucose AS gmi, c.conga1, m.mage
FROM basic b LEFT JOIN conga c USING (subject_id, day) LEFT JOIN mage m USING (subject_id, day)"""

INSULIN_ON_BOARD_SQL = f"""WITH {PUMP_CTE},
{READINGS_CTE},
b AS (SELECT subject_id, ts AS bolus_ts, bolus AS units FROM pump WHERE bolus > 0)
SELECT r.subject_id, r.reading_id, r.ts, r.glucose,
       coalesce(CAST(sum(CAST(b.units AS DECIMAL(18, 6))
                         * CAST(14400 - (epoch(r.ts) - epoch(b.bolus_ts)) AS BIGINT)) AS DOUBLE), 0) / 14400.0 AS iob,
       count(b.bolus_ts) AS active_boluses,
       min(epoch(r.ts) - epoch(b.bolus_ts)) / 60.0 AS last_bolus_minutes
FROM readings r LEFT JOIN b
  ON b.subject_id = r.subject_id AND r.ts >= b.bolus_ts AND r.ts < b.bolus_ts + INTERVAL 240 MINUTE
GROUP BY r.subject_id, r.reading_id, r.ts, r.glucose"""

MEAL_RESPONSE_BY_MODE_SQL = f"""WITH f AS ({MEAL_FEATURES_SQL}),
p AS ({POSTPRANDIAL_RESPONSE_SQL}),
{PUMP_CTE},
sw AS (SELECT subject_id, min(ts) AS switch_ts FROM pump
       WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF' GROUP BY subject_id)
SELECT f.subject_id, CASE WHEN f.meal_ts >= sw.switch_ts THEN 'auto' ELSE 'manual' END AS mode,
       count(*) AS meals, avg(f.carbs) AS mean_carbs, avg(f.mean_glucose) AS mean_glucose,
       avg(f.peak_ratio) AS mean_peak_ratio, avg(p.rise) AS mean_rise
FROM f JOIN sw USING (subject_id) LEFT JOIN p USING (event_id)
GROUP BY 1, 2"""

NOCTURNAL_HYPO_REPORT_SQL = f"""WITH ep AS ({HYPO_EPISODES_SQL.replace("< 54", "< 70")}),
{PUMP_CTE},
{READINGS_CTE},
sw AS (SELECT subject_id, min(ts) AS switch_ts FROM pump
       WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF' GROUP BY subject_id),
nights AS (
  SELECT r.subject_id, CASE WHEN r.ts >= sw.switch_ts THEN 'auto' ELSE 'manual' END AS mode,
         count(DISTINCT CAST(r.ts AS DATE)) AS nights
  FROM readings r JOIN sw USING (subject_id)
  WHERE r.glucose IS NOT NULL AND hour(r.ts) < 6 GROUP BY 1, 2),
lows AS (
  SELECT e.subject_id, CASE WHEN e.start_ts >= sw.switch_ts THEN 'auto' ELSE 'manual' END AS mode,
         count(DISTINCT CAST(e.start_ts AS DATE)) AS nights_with_episode, count(*) AS episodes,
         avg(epoch(e.end_ts) - epoch(e.start_ts)) / 60.0 AS mean_minutes, min(e.nadir) AS lowest_nadir
  FROM ep e JOIN sw USING (subject_id) WHERE hour(e.start_ts) < 6 GROUP BY 1, 2)
SELECT n.subject_id, n.mode, n.nights, coalesce(x.nights_with_episode, 0) AS nights_with_episode,
       coalesce(x.episodes, 0) AS episodes, x.mean_minutes, x.lowest_nadir
FROM nights n LEFT JOIN lows x USING (subject_id, mode)"""

AUTO_MODE_SESSIONS_SQL = f"""WITH {PUMP_CTE},
{READINGS_CTE},
starts AS (SELECT event_id, subject_id, ts FROM pump WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF'),
exits AS (SELECT event_id, subject_id, ts FROM pump WHERE alarm = 'AUTO MODE EXIT'),
ended AS (
  SELECT s.event_id, s.subject_id, s.ts, min((e.ts, e.event_id)) AS way_out
  FROM starts s LEFT JOIN exits e ON e.subject_id = s.subject_id AND (e.ts, e.event_id) > (s.ts, s.event_id)
  GROUP BY ALL),
stays AS (
  SELECT arg_min(event_id, (ts, event_id)) AS event_id, subject_id, min(ts) AS start_ts, way_out[1] AS exit_ts
  FROM ended GROUP BY subject_id, way_out),
whole AS (
  SELECT event_id, subject_id, start_ts, coalesce(exit_ts, last_ts) AS end_ts, exit_ts IS NOT NULL AS exited
  FROM stays JOIN (SELECT subject_id, max(ts) AS last_ts FROM pump GROUP BY subject_id) USING (subject_id))
SELECT w.event_id, w.subject_id, start_ts, end_ts, exited, epoch(end_ts - start_ts) / 3600 AS hours, count(r.glucose) AS valid,
       100.0 * count(*) FILTER (r.glucose BETWEEN 70 AND 180) / nullif(count(r.glucose), 0) AS in_range_pct,
       100.0 * count(*) FILTER (r.glucose < 70) / nullif(count(r.glucose), 0) AS below_pct
FROM whole w LEFT JOIN readings r ON r.subject_id = w.subject_id AND r.glucose IS NOT NULL AND r.ts >= start_ts AND r.ts < end_ts
GROUP BY ALL"""
