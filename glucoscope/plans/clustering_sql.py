"""DuckDB statements that state the scaling and neighbour results over the raw tables.

Independent checks of ``clustering.py``; the pair statement is a plain
all-pairs join, fine for samples only.
"""

from __future__ import annotations

from glucoscope.plans.meals_sql import MEAL_FEATURES_SQL

_POINTS_CTE = f"""
features AS ({MEAL_FEATURES_SQL}),
points AS (SELECT * FROM features WHERE carbs IS NOT NULL AND mean_glucose IS NOT NULL),
stats AS (SELECT avg(carbs) AS mc, stddev_pop(carbs) AS sc, avg(mean_glucose) AS mg,
                 stddev_pop(mean_glucose) AS sg FROM points),
scaled AS (
  SELECT event_id, bin, carbs, mean_glucose,
         CASE WHEN sc = 0 THEN 0.0 ELSE (carbs - mc) / sc END AS carbs_z,
         CASE WHEN sg = 0 THEN 0.0 ELSE (mean_glucose - mg) / sg END AS mean_glucose_z
  FROM points, stats
)"""

STANDARDIZE_FEATURES_SQL = f"WITH {_POINTS_CTE} SELECT event_id, carbs_z, mean_glucose_z FROM scaled"

NEIGHBOUR_PAIRS_SQL = f"""WITH {_POINTS_CTE}
SELECT a.event_id AS a, b.event_id AS b,
       sqrt((a.carbs_z - b.carbs_z) ** 2 + (a.mean_glucose_z - b.mean_glucose_z) ** 2) AS dist
FROM scaled a JOIN scaled b
  ON (a.carbs_z - b.carbs_z) ** 2 + (a.mean_glucose_z - b.mean_glucose_z) ** 2 <= 0.19 * 0.19"""
