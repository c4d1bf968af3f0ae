"""Meal-response jobs: isolated meals, their sensor windows, imputation and features.

Flow: deduplicate the pump log, keep meals, keep isolated meals, cut a window of
readings around each, drop sparse meals and positions, fill the gaps, and
derive per-meal features (carbs, mean glucose, peak ratio, carb bin) as the
input to clustering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.operators import features, impute, meals, modes
from glucoscope.plans.time_in_range import load_device_csv, load_glucose, load_meal_lines, load_pump, load_switches
from glucoscope.runtime import cut_lineage, output_root
from glucoscope.sources import sinks


@dataclass
class MealStages:
    """Intermediate tables of the meal pipeline, materialised once and shared."""

    isolated: DataFrame
    cells: DataFrame
    shape: DataFrame


def stages_from(readings: DataFrame, pump: DataFrame, materialise: bool = True) -> MealStages:
    """Isolated meals, their window cells and the per-subject shape, from analysis views."""
    isolated = meals.isolated_meals(meals.meal_events(pump))
    if materialise:
        isolated = cut_lineage(isolated)
    cells = meals.window_positions(meals.event_windows(isolated, readings))
    if materialise:
        cells = cut_lineage(cells)
    shape = meals.window_shape(isolated, cells)
    return MealStages(isolated, cells, shape)


def meal_stages(spark: SparkSession, source_dir: str, materialise: bool = True) -> MealStages:
    return stages_from(load_glucose(spark, source_dir), load_meal_lines(spark, source_dir), materialise)


def meal_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meals: bolus-wizard entries with a positive carb amount, one row per event."""
    return meals.meal_events(load_meal_lines(spark, source_dir)).select("subject_id", "event_id", "meal_ts", "carbs")


def event_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subject's pump events numbered in time order, before any filtering."""
    return meals.event_sequence(load_pump(spark, source_dir)).select("subject_id", "event_id", "ts", "seq")


def meal_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per meal: seconds since the previous meal and until the next one of the subject."""
    gaps = meals.event_gaps(meals.meal_events(load_meal_lines(spark, source_dir)))
    return gaps.select("subject_id", "event_id", "meal_ts", "gap_prev_seconds", "gap_next_seconds")


def isolated_meals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meals not followed by another meal within two hours."""
    iso = meals.isolated_meals(meals.meal_events(load_meal_lines(spark, source_dir)))
    return iso.select("subject_id", "event_id", "meal_ts", "carbs")


def carb_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: smallest and largest carbs of the isolated meals."""
    iso = meals.isolated_meals(meals.meal_events(load_meal_lines(spark, source_dir)))
    return features.meal_amount_range(iso)


def meal_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings from 30 minutes before to two hours after each isolated meal, with positions."""
    st = meal_stages(spark, source_dir, materialise=False)
    return st.cells.select("subject_id", "event_id", "meal_ts", "reading_id", "ts", "pos", "glucose")


def window_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: isolated meals and the longest window."""
    return meal_stages(spark, source_dir, materialise=False).shape


def window_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ordered, null-padded glucose vector per isolated meal."""
    st = meal_stages(spark, source_dir)
    return meals.window_matrix(st.isolated, st.cells, st.shape)


def usable_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells of the meals and positions that pass the sparsity gates."""
    st = meal_stages(spark, source_dir)
    return impute.usable_windows(st.cells, st.shape)


def _imputed_from(st: MealStages, along: str) -> DataFrame:
    usable = impute.usable_windows(st.cells, st.shape)
    return impute.imputed_windows(usable, impute.kept_meals(st.cells, st.shape), st.isolated, along)


def _imputed(spark: SparkSession, source_dir: str, along: str) -> tuple[MealStages, DataFrame]:
    st = meal_stages(spark, source_dir)
    return st, _imputed_from(st, along)


def imputed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable cells filled across meals by rank, then backward within each meal."""
    return _imputed(spark, source_dir, "meals")[1]


def imputed_windows_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``imputed_windows``, interpolating across meals by meal time instead of rank."""
    return _imputed(spark, source_dir, "time")[1]


def feature_table(readings: DataFrame, pump: DataFrame) -> DataFrame:
    """Per usable isolated meal: carbs, mean glucose, peak ratio and carb bin, from analysis views."""
    st = stages_from(readings, pump)
    stats = features.window_stats(_imputed_from(st, "meals"))
    return (
        stats.join(st.isolated.select("subject_id", "event_id", "meal_ts", "carbs"), ["subject_id", "event_id"])
        .withColumn("bin", features.bin_amounts("carbs"))
        .select("subject_id", "event_id", "meal_ts", "carbs", "mean_glucose", "peak_ratio", "bin")
    )


def meal_features_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per usable isolated meal: carbs, mean glucose, peak ratio and carb bin."""
    return feature_table(load_glucose(spark, source_dir), load_meal_lines(spark, source_dir))


def meal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the feature table, publish it as a new version and return the published rows."""
    path = sinks.publish_table(meal_features_frame(spark, source_dir), output_root(spark), "meal_features")
    return sinks.read_published(spark, path)


def meal_features_from_csv(spark: SparkSession, sensor_path: str, pump_path: str) -> DataFrame:
    """The meal features from headered device CSV exports, as ``time_in_range_from_csv`` reads them."""
    return feature_table(*load_device_csv(spark, sensor_path, pump_path)).drop("event_id")


def feature_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clustering input: meal features with both features present (materialised by the caller)."""
    feats = meal_features_frame(spark, source_dir)
    return feats.filter(F.col("carbs").isNotNull() & F.col("mean_glucose").isNotNull())


def postprandial_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per isolated meal: glucose before eating, the peak within two hours and time to reach it."""
    iso = meals.isolated_meals(meals.meal_events(load_meal_lines(spark, source_dir)))
    return meals.postprandial_response(iso, load_glucose(spark, source_dir))


def meal_response_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and pump mode: usable meals and their mean features and post-meal rise.

    A meal is automatic-mode from the subject's first automatic-mode marker on;
    subjects without a marker are left out, as in the time-in-range report.
    The rise (peak within two hours minus the last reading before eating)
    comes from ``postprandial_response`` for the same meals.
    """
    readings = load_glucose(spark, source_dir)
    pump = load_meal_lines(spark, source_dir)
    feats = feature_table(readings, pump)
    rise = meals.postprandial_response(meals.isolated_meals(meals.meal_events(pump)), readings)
    split = modes.split_by_mode(feats.withColumnRenamed("meal_ts", "ts"), load_switches(spark, source_dir))
    return (
        split.join(rise.select("subject_id", "event_id", "rise"), ["subject_id", "event_id"], "left")
        .groupBy("subject_id", "mode")
        .agg(
            F.count(F.lit(1)).alias("meals"),
            F.avg("carbs").alias("mean_carbs"),
            F.avg("mean_glucose").alias("mean_glucose"),
            F.avg("peak_ratio").alias("mean_peak_ratio"),
            F.avg("rise").alias("mean_rise"),
        )
    )
