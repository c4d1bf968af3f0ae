"""Operational and clinical reports over the device exports.

Each job takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.operators import accuracy, glucose_stats, patients, pump_stats, release, uploads
from glucoscope.operators.ingest import parse_pump
from glucoscope.operators.sequence import ordered_rank
from glucoscope.plans.time_in_range import load_pump, load_readings
from glucoscope.runtime import output_root
from glucoscope.sources import sinks
from glucoscope.sources.tables import read_pump_raw, read_readings_raw, read_table

# --------------------------------------------------------------------- uploads


def upload_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export file checked against the lines it declared.

    Publishes the reconciliation table and, beside it, the alert list of short
    uploads; returns the published reconciliation rows.
    """
    rec = uploads.upload_reconciliation(
        read_table(spark, source_dir, "uploads"), read_readings_raw(spark, source_dir), read_pump_raw(spark, source_dir)
    )
    root = output_root(spark)
    path = sinks.publish_table(rec, root, "upload_reconciliation")
    published = sinks.read_published(spark, path)
    sinks.publish_table(published.filter(F.col("verdict") == "short"), root, "short_upload_alerts")
    return published


def late_upload_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of each export after its cut-off, and whether a later export overtook it."""
    return uploads.late_upload_report(read_table(spark, source_dir, "uploads"))


def duplicate_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: repeated lines and lines re-sent from earlier exports."""
    return uploads.duplicate_lines_report(read_readings_raw(spark, source_dir))


def clinic_upload_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clinic and arrival day: exports, reading lines and late exports."""
    return uploads.clinic_upload_volume(read_table(spark, source_dir, "uploads"), read_readings_raw(spark, source_dir))


# --------------------------------------------------------------------- glucose


def daily_glucose_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and day: count, mean, spread and extremes of valid glucose."""
    return glucose_stats.daily_glucose_stats(load_readings(spark, source_dir))


def glucose_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate glucose quartiles per subject and hour of day."""
    return glucose_stats.glucose_profile(load_readings(spark, source_dir))


def clinic_glucose_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th glucose percentiles per clinic and month."""
    return glucose_stats.clinic_glucose_quantiles(load_readings(spark, source_dir))


def distinct_sensors_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct sensors and subjects per clinic and week."""
    return glucose_stats.distinct_sensors(load_readings(spark, source_dir))


def sensor_session_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sensor session: span, valid share, warm-up, null runs and time in range, to spot failing sensors."""
    return glucose_stats.sensor_session_quality(load_readings(spark, source_dir))


def glucose_rate_of_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and day: rates of change between consecutive valid readings, binned like trend arrows."""
    return glucose_stats.glucose_rate_of_change(load_readings(spark, source_dir))


def sensor_wear_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: how much of the monitored span delivered valid data, and sensors used."""
    return glucose_stats.sensor_wear_summary(load_readings(spark, source_dir))


def time_in_range_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and week: shares of valid readings in, below and above range."""
    return glucose_stats.time_in_range_weekly(load_readings(spark, source_dir))


def top_hypo_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clinic, the five subjects with the highest share of readings below 70 mg/dL."""
    per_subject = glucose_stats.low_share_per_subject(load_readings(spark, source_dir))
    clinic = read_table(spark, source_dir, "patients").select("subject_id", "clinic_id")
    return glucose_stats.top_subjects_per_clinic(per_subject, clinic)


def readings_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subject's readings with a 0-based time rank (ties by reading_id)."""
    ranked = ordered_rank(load_readings(spark, source_dir), ["subject_id"], "day", ["ts", "reading_id"], "seq")
    return ranked.select("subject_id", "reading_id", "ts", "glucose", "seq")


def sensor_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of more than fifteen minutes without a valid reading."""
    return glucose_stats.sensor_gaps(load_readings(spark, source_dir))


def hypo_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of readings below 54 mg/dL lasting at least fifteen minutes."""
    return glucose_stats.hypo_episodes(load_readings(spark, source_dir))


# ------------------------------------------------------------------ pump, people


def alarm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts of each alarm kind per subject."""
    return pump_stats.alarm_summary(load_pump(spark, source_dir))


def daily_insulin_carbs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and day: carbs, meals, bolus insulin, corrections and mean finger-stick."""
    return pump_stats.daily_insulin_carbs(load_pump(spark, source_dir))


def total_daily_insulin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and day: basal and bolus insulin delivered and the basal share, to review pump settings."""
    return pump_stats.total_daily_insulin(load_pump(spark, source_dir))


def sensor_accuracy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sensor model and glucose range: how far readings differ from finger-stick values taken at the same time."""
    people = read_table(spark, source_dir, "patients")
    return accuracy.sensor_accuracy(load_pump(spark, source_dir), load_readings(spark, source_dir), people)


def research_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """All readings without identities, published as a table and returned.

    The key of the pseudonyms is drawn anew for each release and not kept, so releases cannot be linked. Rows are
    laid out by pseudonym and time, so their order tells nothing of the source.
    """
    people = read_table(spark, source_dir, "patients")
    rows = release.anonymous_readings(load_readings(spark, source_dir), people, secrets.token_hex(32))
    order = ["pseudonym", "day_no", "second_of_day"]
    path = sinks.publish_table(
        rows.repartitionByRange(*order).sortWithinPartitions(*order), output_root(spark), "research_release"
    )
    return sinks.read_published(spark, path)


def marker_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects whose automatic-mode marker is missing or has look-alike texts.

    Works on raw lines: copies of an event agree on its alarm, and events are counted by id, also those
    whose time cannot be read.
    """
    return pump_stats.marker_audit(read_table(spark, source_dir, "patients"), parse_pump(read_pump_raw(spark, source_dir)))


def patient_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with their clinic and normalised labels."""
    return patients.patient_directory(read_table(spark, source_dir, "patients"), read_table(spark, source_dir, "clinics"))
