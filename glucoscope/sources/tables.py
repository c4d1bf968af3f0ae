"""Declared schemas of the device-export tables and a reader that enforces them.

Reading with a declared schema binds Parquet columns by name, skips schema
inference on large folders and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLINICS = T.StructType([
    T.StructField("clinic_id", T.LongType()),
    T.StructField("clinic_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

PATIENTS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("clinic_id", T.LongType()),
    T.StructField("external_ref", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("diabetes_type", T.StringType()),
    T.StructField("pump_model", T.StringType()),
    T.StructField("sensor_model", T.StringType()),
    T.StructField("enrolled_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("clinic_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("covers_until", T.TimestampNTZType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("declared_readings", T.LongType()),
    T.StructField("declared_events", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_style", T.StringType()),
])

CGM_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("clinic_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("reading_date", T.StringType()),
    T.StructField("reading_time", T.StringType()),
    T.StructField("sensor_glucose", T.DoubleType()),
    T.StructField("isig_value", T.DoubleType()),
    T.StructField("sensor_serial", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

PUMP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("clinic_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("alarm", T.StringType()),
    T.StructField("bwz_carb_input", T.DoubleType()),
    T.StructField("bolus_volume_delivered", T.DoubleType()),
    T.StructField("basal_rate", T.DoubleType()),
    T.StructField("bg_input", T.DoubleType()),
    T.StructField("notes", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "clinics": CLINICS,
    "patients": PATIENTS,
    "uploads": UPLOADS,
    "cgm_readings": CGM_READINGS,
    "pump_events": PUMP_EVENTS,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_readings_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "cgm_readings")


def read_pump_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "pump_events")
