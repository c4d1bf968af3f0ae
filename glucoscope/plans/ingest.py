"""Ingest jobs: raw export lines to clean tables, quarantine and CSV report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoscope.functions.timeparse import device_timestamp
from glucoscope.operators import ingest
from glucoscope.operators.ranges import REPORT_COLUMNS
from glucoscope.operators.sequence import global_index
from glucoscope.plans.time_in_range import time_in_range_frame
from glucoscope.runtime import output_root
from glucoscope.sources import csv_io, sinks
from glucoscope.sources.tables import read_pump_raw, read_readings_raw, read_table

REPORT_SCHEMA = T.StructType(
    [T.StructField("subject_id", T.LongType()), T.StructField("mode", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in REPORT_COLUMNS]
)


def _publish_clean(spark: SparkSession, clean: DataFrame, quarantine: DataFrame, table: str,
                   columns: list[str]) -> DataFrame:
    root = output_root(spark)
    path = sinks.publish_table(
        clean.withColumn("day", F.to_date("ts")), root, table, partition_by=["day"]
    )
    sinks.publish_table(quarantine, root, f"{table}_quarantine")
    return sinks.read_published(spark, path).select(*columns)


def cgm_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean readings: one row per reading with parsed time, NaN as null and arrival lineage.

    Publishes the clean table partitioned by device day, and the lines whose
    date or time does not parse as a quarantine table. A rerun publishes a new
    version with the same rows.
    """
    raw = read_readings_raw(spark, source_dir)
    return _publish_clean(
        spark, ingest.clean_readings(raw), ingest.quarantine_bad_time(raw, "reading_date", "reading_time"),
        "cgm_clean", ingest.READING_COLUMNS,
    )


def pump_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean pump events: one row per event, parsed time, values as sent, lineage."""
    raw = read_pump_raw(spark, source_dir)
    return _publish_clean(
        spark, ingest.clean_pump(raw), ingest.quarantine_bad_time(raw, "event_date", "event_time"),
        "pump_clean", ingest.PUMP_COLUMNS,
    )


def device_csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Clean readings from sensor CSV exports that do not say how they write dates.

    Each file's format is chosen from its own lines. Publishes the readings, keyed by the exports' ``Index``,
    and a quarantine table with every line of undecided files and every line that its file's format cannot read.
    """
    lines, root = csv_io.sensor_lines(spark, path, undecided=None), output_root(spark)
    clean = lines.filter(F.col("ts").isNotNull()).select(
        F.col("index").try_cast("long").alias("reading_id"), "subject_id", "ts", csv_io.number("glucose").alias("glucose"), "date_format",
    )
    sinks.publish_table(csv_io.unreadable_lines(lines), root, "device_readings_quarantine")
    return sinks.read_published(spark, sinks.publish_table(clean, root, "device_readings"))


def validate_readings(raw: DataFrame, patients: DataFrame, uploads: DataFrame) -> DataFrame:
    """Raw reading lines that break an ingest rule, one row per (reading_id, upload_id).

    Rules in order, the first failed one is the reason: bad_time, nan_glucose,
    out_of_range (below 40 or above 400 mg/dL), unknown_subject, unknown_upload.
    """
    known_subjects = patients.select("subject_id", F.lit(True).alias("_known_subject")).distinct()
    known_uploads = uploads.select("upload_id", F.lit(True).alias("_known_upload")).distinct()
    g = F.col("sensor_glucose")
    reason = (
        F.when(device_timestamp("reading_date", "reading_time").isNull(), F.lit("bad_time"))
        .when(F.isnan(g), F.lit("nan_glucose"))
        .when((g < 40) | (g > 400), F.lit("out_of_range"))
        .when(F.col("_known_subject").isNull(), F.lit("unknown_subject"))
        .when(F.col("_known_upload").isNull(), F.lit("unknown_upload"))
    )
    return (
        raw.join(known_subjects, "subject_id", "left")
        .join(known_uploads, "upload_id", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("reading_id", "upload_id")
        .agg(F.min("reason").alias("reason"), F.count(F.lit(1)).alias("n"))
    )


def reading_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of raw reading lines with the first rule each breaks; published and returned."""
    bad = validate_readings(
        read_readings_raw(spark, source_dir),
        read_table(spark, source_dir, "patients"),
        read_table(spark, source_dir, "uploads"),
    )
    path = sinks.publish_table(bad, output_root(spark), "reading_quarantine")
    return sinks.read_published(spark, path)


def report_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the time-in-range report as headerless CSV in a new run folder and read it back.

    Rows are ordered by subject_id, then manual before auto; ``line_no`` is the
    1-based line number in that order.
    """
    mode_order = F.when(F.col("mode") == "manual", 0).otherwise(1)
    root = output_root(spark)
    path = sinks.new_version_path(root, "time_in_range_csv")
    csv_io.write_report_csv(time_in_range_frame(spark, source_dir), path, [F.col("subject_id"), mode_order])
    sinks.announce(spark, root, "time_in_range_csv", path)
    back = csv_io.read_report_csv(spark, path, REPORT_SCHEMA).withColumn("_mode_order", mode_order)
    numbered = global_index(back, ["subject_id", "_mode_order"], "line_no")
    return numbered.select((F.col("line_no") + 1).alias("line_no"), "subject_id", "mode", *REPORT_COLUMNS)
