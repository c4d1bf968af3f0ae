"""DuckDB statements that state the meal pipeline's results over the raw tables.

They serve as independent checks of the Spark jobs in ``meals.py``: the
statements follow the definitions literally (plain range joins, whole-subject
windows), which is fine for checking samples but not for large data.
"""

from __future__ import annotations

_PARSE = """
  CASE WHEN regexp_full_match({d}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
        AND regexp_full_match({t}, '\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
       THEN try_strptime({d} || ' ' || {t}, '%m/%d/%Y %H:%M:%S') END"""

#: Of repeated lines the first to arrive counts.
_FIRST = "QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY uploaded_at, upload_id) = 1"
_NUMBER = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

PUMP_CTE = f"""
pump AS (
  SELECT * FROM (
    SELECT event_id, subject_id, clinic_id, {_PARSE.format(d='event_date', t='event_time')} AS ts, event_type, alarm,
           {_NUMBER.format(c='bwz_carb_input')} AS carbs, {_NUMBER.format(c='bolus_volume_delivered')} AS bolus,
           {_NUMBER.format(c='basal_rate')} AS basal_rate, {_NUMBER.format(c='bg_input')} AS bg_input
    FROM pump_events {_FIRST.format(key='event_id')}) WHERE ts IS NOT NULL
)"""

READINGS_CTE = f"""
readings AS (
  SELECT * FROM (
    SELECT reading_id, subject_id, clinic_id, {_PARSE.format(d='reading_date', t='reading_time')} AS ts,
           {_NUMBER.format(c='sensor_glucose')} AS glucose, sensor_serial
    FROM cgm_readings {_FIRST.format(key='reading_id')}) WHERE ts IS NOT NULL
)"""

MEALS_CTE = f"""{PUMP_CTE},
meals AS (SELECT subject_id, event_id, ts AS meal_ts, carbs FROM pump WHERE carbs > 0),
isolated AS (
  SELECT subject_id, event_id, meal_ts, carbs FROM (
    SELECT *, lead(meal_ts) OVER (PARTITION BY subject_id ORDER BY meal_ts, event_id) AS next_ts
    FROM meals)
  WHERE next_ts IS NULL OR next_ts > meal_ts + INTERVAL 120 MINUTE
)"""

CELLS_CTE = f"""{MEALS_CTE},
{READINGS_CTE},
cells AS (
  SELECT i.subject_id, i.event_id, i.meal_ts, r.reading_id, r.ts, r.glucose,
         CAST(row_number() OVER (PARTITION BY i.event_id ORDER BY r.ts, r.reading_id) - 1 AS INTEGER) AS pos
  FROM isolated i JOIN readings r
    ON r.subject_id = i.subject_id
   AND r.ts >= i.meal_ts - INTERVAL 30 MINUTE AND r.ts < i.meal_ts + INTERVAL 120 MINUTE
),
shape AS (
  SELECT n.subject_id, n.n_meals, CAST(coalesce(w.width, 0) AS INTEGER) AS width
  FROM (SELECT subject_id, count(*) AS n_meals FROM isolated GROUP BY subject_id) n
  LEFT JOIN (SELECT subject_id, max(pos) + 1 AS width FROM cells GROUP BY subject_id) w USING (subject_id)
)"""

USABLE_CTE = f"""{CELLS_CTE},
kept_meals AS (
  SELECT c.subject_id, c.event_id FROM cells c JOIN shape s USING (subject_id)
  GROUP BY c.subject_id, c.event_id, s.width
  HAVING count(c.glucose) >= 1 AND count(c.glucose) >= s.width * 0.25
),
in_kept AS (SELECT c.* FROM cells c JOIN kept_meals k USING (subject_id, event_id)),
kept_pos AS (
  SELECT c.subject_id, c.pos FROM in_kept c JOIN shape s USING (subject_id)
  GROUP BY c.subject_id, c.pos, s.n_meals
  HAVING count(c.glucose) >= 1 AND count(c.glucose) >= s.n_meals * 0.25
),
usable AS (SELECT c.subject_id, c.event_id, c.pos, c.glucose FROM in_kept c JOIN kept_pos p USING (subject_id, pos))"""


def _imputed_cte(x_expr: str) -> str:
    return f"""{USABLE_CTE},
grid AS (
  SELECT m.subject_id, m.event_id, i.meal_ts, p.pos, u.glucose
  FROM (SELECT subject_id, event_id FROM kept_meals) m
  JOIN isolated i USING (event_id)
  JOIN (SELECT DISTINCT subject_id, pos FROM usable) p ON p.subject_id = m.subject_id
  LEFT JOIN usable u ON u.event_id = m.event_id AND u.pos = p.pos
),
ranked AS (
  SELECT *, {x_expr} AS x FROM grid
),
neighbours AS (
  SELECT *,
    last_value(CASE WHEN glucose IS NOT NULL THEN x END IGNORE NULLS) OVER w_prev AS px,
    last_value(glucose IGNORE NULLS) OVER w_prev AS pv,
    first_value(CASE WHEN glucose IS NOT NULL THEN x END IGNORE NULLS) OVER w_next AS nx,
    first_value(glucose IGNORE NULLS) OVER w_next AS nv
  FROM ranked
  WINDOW w_prev AS (PARTITION BY subject_id, pos ORDER BY meal_ts, event_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY subject_id, pos ORDER BY meal_ts, event_id
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
interpolated AS (
  SELECT subject_id, event_id, meal_ts, pos,
         coalesce(glucose,
                  CASE WHEN pv IS NOT NULL AND nv IS NOT NULL
                       THEN pv + (nv - pv) * ((x - px) / (nx - px)) END,
                  pv) AS glucose
  FROM neighbours
),
imputed AS (
  SELECT subject_id, event_id, meal_ts, pos,
         first_value(glucose IGNORE NULLS) OVER (PARTITION BY event_id ORDER BY pos
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS glucose
  FROM interpolated
)"""


_RANK_X = "CAST(row_number() OVER (PARTITION BY subject_id, pos ORDER BY meal_ts, event_id) - 1 AS DOUBLE)"
_TIME_X = "CAST(epoch(meal_ts) AS DOUBLE)"

MEAL_EVENTS_SQL = f"WITH {MEALS_CTE} SELECT subject_id, event_id, meal_ts, carbs FROM meals"

EVENT_SEQUENCE_SQL = f"""WITH {PUMP_CTE}
SELECT subject_id, event_id, ts,
       row_number() OVER (PARTITION BY subject_id ORDER BY ts, event_id) - 1 AS seq
FROM pump"""

MEAL_GAPS_SQL = f"""WITH {MEALS_CTE}
SELECT subject_id, event_id, meal_ts,
  CAST(epoch(meal_ts) - epoch(lag(meal_ts) OVER w) AS BIGINT) AS gap_prev_seconds,
  CAST(epoch(lead(meal_ts) OVER w) - epoch(meal_ts) AS BIGINT) AS gap_next_seconds
FROM meals WINDOW w AS (PARTITION BY subject_id ORDER BY meal_ts, event_id)"""

ISOLATED_MEALS_SQL = f"WITH {MEALS_CTE} SELECT subject_id, event_id, meal_ts, carbs FROM isolated"

CARB_RANGE_SQL = f"""WITH {MEALS_CTE}
SELECT subject_id, min(carbs) AS min_carbs, max(carbs) AS max_carbs, count(*) AS meals
FROM isolated GROUP BY subject_id"""

MEAL_WINDOWS_SQL = f"""WITH {CELLS_CTE}
SELECT subject_id, event_id, meal_ts, reading_id, ts, pos, glucose FROM cells"""

WINDOW_SHAPE_SQL = f"WITH {CELLS_CTE} SELECT subject_id, n_meals, width FROM shape"

USABLE_WINDOWS_SQL = f"WITH {USABLE_CTE} SELECT subject_id, event_id, pos, glucose FROM usable"

IMPUTED_WINDOWS_SQL = f"WITH {_imputed_cte(_RANK_X)} SELECT subject_id, event_id, pos, glucose FROM imputed"

IMPUTED_WINDOWS_BY_TIME_SQL = (
    f"WITH {_imputed_cte(_TIME_X)} SELECT subject_id, event_id, pos, glucose FROM imputed"
)

MEAL_FEATURES_SQL = f"""WITH {_imputed_cte(_RANK_X)},
stats AS (
  SELECT subject_id, event_id, avg(glucose) AS mean_glucose,
         max(glucose) / nullif(max(CASE WHEN pos = 0 THEN glucose END), 0) AS peak_ratio
  FROM imputed GROUP BY subject_id, event_id
)
SELECT s.subject_id, s.event_id, i.meal_ts, i.carbs, s.mean_glucose, s.peak_ratio,
       CAST(CASE WHEN i.carbs <= 23 THEN 0 WHEN i.carbs <= 43 THEN 1 WHEN i.carbs <= 63 THEN 2
                 WHEN i.carbs <= 83 THEN 3 WHEN i.carbs <= 103 THEN 4 ELSE 5 END AS INTEGER) AS bin
FROM stats s JOIN isolated i USING (event_id)"""
