"""Clinical constants shared by the operators.

The values follow the classic time-in-range analysis of a CGM series: a day
nominally holds one reading every five minutes, and a day counts only if more
than 80 percent of those readings are present.
"""

from __future__ import annotations

# Alarm text a pump writes when it switches to automatic (closed-loop) mode.
AUTO_MODE_MARKER = "AUTO MODE ACTIVE PLGM OFF"
# Alarm text when it falls back to manual mode.
AUTO_MODE_EXIT = "AUTO MODE EXIT"

# Nominal readings per day (one every five minutes) and per week.
READINGS_PER_DAY = 288
READINGS_PER_WEEK = 7 * READINGS_PER_DAY

# A (subject, mode, day) is covered when it holds more than this share of a day.
COVERAGE_FRACTION = 0.8

# Glucose bands in report order, as (name, lower, upper) in mg/dL; bounds are
# inclusive and None means unbounded. hyper and hyper_critical are strict
# (> 180, > 250), the hypo bands strict below (< 70, < 54).
BANDS = (
    ("hyper", "gt", 180.0),
    ("hyper_critical", "gt", 250.0),
    ("in_range", "between", (70.0, 180.0)),
    ("in_range_secondary", "between", (70.0, 150.0)),
    ("hypo_l1", "lt", 70.0),
    ("hypo_l2", "lt", 54.0),
)
BAND_NAMES = tuple(name for name, _, _ in BANDS)

# Day segments in report order: overnight is before 06:00, daytime from 06:00.
SEGMENTS = ("overnight", "daytime", "wholeday")
NIGHT_END_HOUR = 6

MODES = ("manual", "auto")

# Meal windows: from 30 minutes before a meal to 120 minutes after it, and a
# meal is isolated when the next one is more than 120 minutes later.
WINDOW_BEFORE_MINUTES = 30
WINDOW_AFTER_MINUTES = 120
ISOLATION_MINUTES = 120

# A window or a position survives when it holds at least this share of values.
SPARSITY_FRACTION = 0.25

# Upper edges of the carb bins (grams), right-closed: <= 23 is bin 0, > 103 bin 5.
CARB_BIN_EDGES = (23.0, 43.0, 63.0, 83.0, 103.0)

# Clustering defaults for the meal features.
KMEANS_K = 10
KMEANS_MAX_ROUNDS = 20
DBSCAN_EPS = 0.19
DBSCAN_MIN_SAMPLES = 5
