"""DuckDB statements that state the results of the insulin, sensor accuracy and release jobs."""

from __future__ import annotations

from glucoscope.plans.meals_sql import PUMP_CTE, READINGS_CTE

_SECONDS = "epoch(least(s.until, d.day + INTERVAL 1 DAY)) - epoch(greatest(s.since, CAST(d.day AS TIMESTAMP)))"

TOTAL_DAILY_INSULIN_SQL = f"""WITH {PUMP_CTE},
rates AS (SELECT subject_id, ts, arg_max(basal_rate, event_id) AS rate FROM pump
          WHERE event_type = 'BASAL' AND basal_rate IS NOT NULL GROUP BY subject_id, ts),
ends AS (SELECT subject_id, min(ts) AS first_ts, max(ts) AS last_ts FROM pump GROUP BY subject_id),
spans AS (SELECT subject_id, rate, ts AS since,
                 coalesce(lead(ts) OVER (PARTITION BY subject_id ORDER BY ts), last_ts) AS until
          FROM rates JOIN ends USING (subject_id)),
days AS (SELECT subject_id, CAST(unnest(generate_series(date_trunc('day', first_ts), date_trunc('day', last_ts),
                                                        INTERVAL 1 DAY)) AS DATE) AS day FROM ends),
basal AS (SELECT d.subject_id, d.day, sum({_SECONDS}) / 3600.0 AS basal_hours,
                 CAST(sum(CAST(s.rate AS DECIMAL(18,6)) * CAST({_SECONDS} AS INTEGER)) AS DOUBLE) / 3600.0 AS basal_units
          FROM days d JOIN spans s ON s.subject_id = d.subject_id AND s.since < d.day + INTERVAL 1 DAY AND s.until > d.day
          GROUP BY d.subject_id, d.day),
boluses AS (SELECT subject_id, CAST(ts AS DATE) AS day, CAST(sum(CAST(bolus AS DECIMAL(18,6))) AS DOUBLE) AS units FROM pump GROUP BY ALL)
SELECT d.subject_id, d.day, coalesce(b.basal_hours, 0) AS basal_hours, b.basal_units,
       coalesce(x.units, 0) AS bolus_units, b.basal_units + coalesce(x.units, 0) AS total_units,
       100 * b.basal_units / nullif(b.basal_units + coalesce(x.units, 0), 0) AS basal_pct
FROM days d LEFT JOIN basal b USING (subject_id, day) LEFT JOIN boluses x USING (subject_id, day)"""

SENSOR_ACCURACY_REPORT_SQL = f"""WITH {PUMP_CTE},
{READINGS_CTE},
near AS (
  SELECT p.event_id, r.glucose,
         row_number() OVER (PARTITION BY p.event_id ORDER BY abs(epoch(r.ts) - epoch(p.ts)), r.ts, r.reading_id) AS place
  FROM pump p JOIN readings r ON r.subject_id = p.subject_id AND r.glucose IS NOT NULL
   AND r.ts BETWEEN p.ts - INTERVAL 300 SECOND AND p.ts + INTERVAL 300 SECOND
  WHERE p.bg_input > 0),
models AS (SELECT DISTINCT subject_id, nullif(upper(trim(sensor_model)), '') AS model FROM patients)
SELECT coalesce(m.model, 'UNKNOWN') AS sensor_model,
       CASE WHEN p.bg_input < 70 THEN 'low' WHEN p.bg_input <= 180 THEN 'in_range' ELSE 'high' END AS bg_range,
       count(*) AS fingersticks, count(n.glucose) AS pairs,
       avg(100 * abs(n.glucose - p.bg_input) / p.bg_input) AS mard, avg(n.glucose - p.bg_input) AS bias
FROM pump p LEFT JOIN near n ON n.event_id = p.event_id AND n.place = 1 LEFT JOIN models m ON m.subject_id = p.subject_id
WHERE p.bg_input > 0 GROUP BY 1, 2"""

# The released rows without their pseudonyms, whose form is free.
RESEARCH_RELEASE_SQL = f"""WITH {READINGS_CTE},
people AS (
  SELECT f.subject_id, f.first_day, CAST(floor(p.birth_year / 10) * 10 AS INT) AS birth_decade,
         CASE WHEN upper(trim(p.sex)) IN ('F', 'M', 'X') THEN upper(trim(p.sex)) END AS sex,
         CASE regexp_replace(upper(p.diabetes_type), '\\s', '', 'g')
              WHEN 'T1' THEN 'T1' WHEN 'TYPE1' THEN 'T1' WHEN 'T2' THEN 'T2' WHEN 'TYPE2' THEN 'T2' WHEN 'LADA' THEN 'LADA'
         END AS diabetes_type
  FROM (SELECT subject_id, min(CAST(ts AS DATE)) AS first_day FROM readings GROUP BY subject_id) f
  LEFT JOIN patients p USING (subject_id)),
sized AS (SELECT *, count(*) OVER (PARTITION BY birth_decade, sex, diabetes_type) >= 5 AS shared FROM people)
SELECT CAST(r.ts AS DATE) - s.first_day AS day_no,
       hour(r.ts) * 3600 + minute(r.ts) * 60 + second(r.ts) AS second_of_day, r.glucose,
       CASE WHEN shared THEN birth_decade END AS birth_decade, CASE WHEN shared THEN sex END AS sex,
       CASE WHEN shared THEN diabetes_type END AS diabetes_type
FROM readings r JOIN sized s USING (subject_id)"""
