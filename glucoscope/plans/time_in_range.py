"""Time-in-range jobs: from raw exports to the per-subject band report.

Flow: deduplicate and parse the readings, drop days holding a null, find each
subject's first automatic-mode marker, split the readings by mode, gate each
(subject, mode, day) on coverage, count readings per segment and band, and
average the daily percentages.

Each job takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.config import AUTO_MODE_MARKER
from glucoscope.operators import ingest, modes, patients, quality, ranges
from glucoscope.runtime import output_root
from glucoscope.sources import csv_io, sinks
from glucoscope.sources.tables import read_pump_raw, read_readings_raw, read_table


def load_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.readings(read_readings_raw(spark, source_dir))


def load_glucose(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.glucose_readings(read_readings_raw(spark, source_dir))


def load_pump(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.pump_events(read_pump_raw(spark, source_dir))


def marker_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Switch time and number of markers, from the marker lines only; no time if none of a subject's is readable.

    Copies of an event agree on the alarm text, so filtering raw lines on the
    exact marker before deduplication gives the same events, and the filter
    is pushed into the Parquet scan.
    """
    raw = read_pump_raw(spark, source_dir).filter(F.col("alarm") == F.lit(AUTO_MODE_MARKER))
    return modes.first_marker_time(ingest.parse_pump(raw))


def load_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known switch times."""
    return marker_times(spark, source_dir).filter(F.col("switch_ts").isNotNull())


def load_meal_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pump view of the lines with a positive carb entry, deduplicated (copies agree on carbs)."""
    return ingest.pump_events(read_pump_raw(spark, source_dir).filter(F.col("bwz_carb_input") > 0))


def covered_band_counts(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Wide daily counts of the covered (subject, mode, day) groups.

    Readings are counted first; the null gate then works on the counts, at most two rows a day.
    """
    daily = ranges.daily_band_counts(modes.split_by_mode(readings, switches))
    return ranges.covered_days(quality.drop_counts_with_nulls(daily))


def day_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and day: readings, nulls, and whether the null gate keeps the day."""
    return quality.day_completeness(load_readings(spark, source_dir))


def auto_mode_switch_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each subject's pump first entered automatic mode."""
    return marker_times(spark, source_dir).select("subject_id", "switch_ts", "marker_events")


def mode_split_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reading of a subject with a switch, labelled manual or auto."""
    split = modes.split_by_mode(load_readings(spark, source_dir), load_switches(spark, source_dir))
    return split.select("reading_id", "subject_id", "ts", "glucose", "mode")


def daily_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings per subject, mode and day after the null gate, and whether the day is covered."""
    split = modes.split_by_mode(load_readings(spark, source_dir), load_switches(spark, source_dir))
    return quality.drop_counts_with_nulls(quality.daily_coverage(split)).select("subject_id", "mode", "day", "readings", "covered")


def daily_time_in_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per covered day, segment and band: count and percentage of a 288-reading day."""
    covered = covered_band_counts(load_readings(spark, source_dir), load_switches(spark, source_dir))
    return ranges.daily_time_in_band(covered).select(
        "subject_id", "mode", "day", "segment", "band", "n", "pct"
    )


def mean_time_in_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject, mode, segment and band: mean daily percentage over hit days and all days."""
    covered = covered_band_counts(load_readings(spark, source_dir), load_switches(spark, source_dir))
    return ranges.mean_time_in_band(covered)


def band_report(readings: DataFrame, pump: DataFrame) -> DataFrame:
    """The per-subject report from analysis views of readings and pump events."""
    switches = modes.first_marker_time(pump)
    covered = covered_band_counts(readings, switches)
    return ranges.band_report_wide(covered, switches)


def time_in_range_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-subject report as a lazy DataFrame (rows manual and auto, 18 columns)."""
    switches = load_switches(spark, source_dir)
    return ranges.band_report_wide(covered_band_counts(load_readings(spark, source_dir), switches), switches)


def load_device_csv(spark: SparkSession, sensor_path: str, pump_path: str) -> tuple[DataFrame, DataFrame]:
    """Readings and pump events of device CSV exports; lines with an unreadable time are published as quarantine."""
    sensor, pump = csv_io.sensor_lines(spark, sensor_path), csv_io.pump_lines(spark, pump_path)
    bad = csv_io.unreadable_lines(sensor).union(csv_io.unreadable_lines(pump))
    sinks.publish_table(bad, output_root(spark), "device_csv_quarantine")
    return csv_io.sensor_readings(sensor), csv_io.pump_events(pump)


def time_in_range_from_csv(spark: SparkSession, sensor_path: str, pump_path: str) -> DataFrame:
    """The per-subject report from headered device CSV exports instead of Parquet tables.

    ``sensor_path`` holds sensor exports (Date, Time, Sensor Glucose (mg/dL))
    and ``pump_path`` pump exports (Date, Time, Alarm, BWZ Carb Input (grams)),
    each with a ``subject_id=<n>`` folder per subject. One line per reading is
    assumed, as a device writes it; the rest of the job is the Parquet one.
    """
    return band_report(*load_device_csv(spark, sensor_path, pump_path))


def time_in_range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the report, publish it as a new table version and return the published rows."""
    path = sinks.publish_table(time_in_range_frame(spark, source_dir), output_root(spark), "time_in_range_report")
    return sinks.read_published(spark, path)


def switch_effect_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: change in whole-day time in range and below range from manual to automatic mode."""
    report = time_in_range_frame(spark, source_dir)
    wide = report.groupBy("subject_id").agg(
        F.max(F.when(F.col("mode") == "manual", F.col("wholeday_in_range"))).alias("in_range_manual"),
        F.max(F.when(F.col("mode") == "auto", F.col("wholeday_in_range"))).alias("in_range_auto"),
        F.max(F.when(F.col("mode") == "manual", F.col("wholeday_hypo_l1"))).alias("hypo_manual"),
        F.max(F.when(F.col("mode") == "auto", F.col("wholeday_hypo_l1"))).alias("hypo_auto"),
    )
    return wide.select(
        "subject_id", "in_range_manual", "in_range_auto",
        (F.col("in_range_auto") - F.col("in_range_manual")).alias("delta_in_range"),
        "hypo_manual", "hypo_auto",
        (F.col("hypo_auto") - F.col("hypo_manual")).alias("delta_hypo"),
    )


def cohort_time_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean whole-day time in range and below range per diabetes type and mode."""
    people = patients.patient_directory(
        read_table(spark, source_dir, "patients"), read_table(spark, source_dir, "clinics")
    ).select("subject_id", F.coalesce(F.col("diabetes_type"), F.lit("unknown")).alias("diabetes_type"))
    report = time_in_range_frame(spark, source_dir).join(people, "subject_id")
    return report.groupBy("diabetes_type", "mode").agg(
        F.count("wholeday_in_range").alias("subjects"),
        F.avg("wholeday_in_range").alias("mean_in_range"),
        F.avg("wholeday_hypo_l1").alias("mean_hypo_l1"),
    )


def clinic_time_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clinic and mode: reporting subjects and their mean, min and max whole-day time in range."""
    clinic_of = read_table(spark, source_dir, "patients").select("subject_id", "clinic_id")
    per_clinic = (
        time_in_range_frame(spark, source_dir).join(clinic_of, "subject_id")
        .groupBy("clinic_id", "mode")
        .agg(
            F.count("wholeday_in_range").alias("subjects"),
            F.avg("wholeday_in_range").alias("mean_in_range"),
            F.min("wholeday_in_range").alias("min_in_range"),
            F.max("wholeday_in_range").alias("max_in_range"),
        )
    )
    sites = read_table(spark, source_dir, "clinics").select(
        "clinic_id", F.trim("clinic_name").alias("clinic_name"),
        F.explode(F.array(F.lit("manual"), F.lit("auto"))).alias("mode"),
    )
    return sites.join(per_clinic, ["clinic_id", "mode"], "left").select(
        "clinic_id", "clinic_name", "mode",
        F.coalesce(F.col("subjects"), F.lit(0)).cast("long").alias("subjects"),
        "mean_in_range", "min_in_range", "max_in_range",
    )
