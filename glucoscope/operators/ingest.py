"""Raw device lines to clean, one-row-per-key tables.

Exports repeat lines (a line written twice into one file) and re-send the tail
of the previous export. Copies of a key agree on owner, device time and values;
they differ only in the export that carried them. Deduplication is a grouped
aggregation over lines that were shuffled by their key first: nearly every key
has few copies, so combining them before the shuffle would sort all lines for
little, and repeat their arrival with each value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import device_timestamp, nan_to_null

READING_COLUMNS = [
    "reading_id", "subject_id", "clinic_id", "ts", "glucose", "isig", "sensor_serial",
    "first_upload_id", "first_uploaded_at", "copies",
]

PUMP_COLUMNS = [
    "event_id", "subject_id", "clinic_id", "ts", "event_type", "alarm", "carbs", "bolus",
    "basal_rate", "bg_input", "notes", "first_upload_id", "copies",
]


def _earliest_arrival() -> F.Column:
    # Struct order compares uploaded_at first, then upload_id: the earliest copy.
    return F.min(F.struct(F.col("uploaded_at"), F.col("upload_id")))


def parse_readings(raw: DataFrame) -> DataFrame:
    """Raw reading lines with ``ts`` parsed (null when unparsable) and NaN turned to null."""
    return (
        raw.withColumn("ts", device_timestamp("reading_date", "reading_time"))
        .withColumn("glucose", nan_to_null("sensor_glucose"))
        .withColumn("isig", nan_to_null("isig_value"))
    )


READING_VALUES = ["subject_id", "clinic_id", "ts", "glucose", "isig", "sensor_serial"]
PUMP_VALUES = [
    "subject_id", "clinic_id", "ts", "event_type", "alarm", "carbs", "bolus", "basal_rate", "bg_input", "notes",
]


def _copies(lines: DataFrame, key: str) -> GroupedData:
    """Lines grouped by ``key``, each shuffled as it is."""
    return lines.repartition(key).groupBy(key)


def _partials(parsed: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key: the values of the first copy to arrive, its export, the number of copies and the last arrival.

    Each value is picked on its own, so Catalyst prunes those that a job does not use.
    """
    arrival = F.struct("uploaded_at", "upload_id")
    return _copies(parsed, key).agg(
        *[F.min_by(v, arrival).alias(v) for v in values],
        _earliest_arrival().alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("uploaded_at").alias("last_arrival"),
    )


def _merge(partials: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Combine partial rows of the same key: the upsert rule, associative and commutative."""
    return _copies(partials, key).agg(
        *[F.min_by(v, "first").alias(v) for v in values],
        F.min("first").alias("first"),
        F.sum("copies").cast("long").alias("copies"),
        F.max("last_arrival").alias("last_arrival"),
    )


def reading_partials(raw: DataFrame) -> DataFrame:
    """Mergeable per-reading aggregates of a set of raw lines (one export, a batch, or all)."""
    return _partials(parse_readings(raw), "reading_id", READING_VALUES)


def merge_reading_partials(partials: DataFrame) -> DataFrame:
    """Clean readings from any collection of partials; lines that never parse are left out."""
    return _finish_readings(_merge(partials, "reading_id", READING_VALUES))


def _finish_readings(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("ts").isNotNull()).select(
        "reading_id", *READING_VALUES,
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("first.uploaded_at").alias("first_uploaded_at"),
        "copies", "last_arrival",
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per reading_id with parsed time, values and arrival lineage.

    ``copies`` counts every input line of the reading, exact duplicates included.
    Readings whose text never parses are left out (see ``quarantine_bad_time``).
    Built from the same partial aggregates that incremental merges apply one
    export at a time, so a full rebuild and any sequence of merges agree.
    """
    return _finish_readings(reading_partials(raw)).select(*READING_COLUMNS)


def readings(raw: DataFrame) -> DataFrame:
    """Analysis view of the readings: one row per reading_id with ``day``.

    Columns: reading_id, subject_id, clinic_id, ts, day, glucose, sensor_serial.
    Catalyst prunes the lineage aggregates that analyses do not use.
    """
    return readings_view(clean_readings(raw))


def glucose_readings(raw: DataFrame) -> DataFrame:
    """The columns of ``readings`` that glucose analyses use: reading_id, subject_id, ts, day, glucose.

    They are picked together with the arrival that orders the copies.
    """
    first = F.min(F.struct("uploaded_at", "upload_id", "subject_id", "ts", "glucose")).alias("_first")
    merged = _copies(parse_readings(raw), "reading_id").agg(first).select("reading_id", "_first.*")
    return merged.filter(F.col("ts").isNotNull()).select(
        "reading_id", "subject_id", "ts", F.to_date("ts").alias("day"), "glucose"
    )


def parse_pump(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", device_timestamp("event_date", "event_time"))


def pump_partials(raw: DataFrame) -> DataFrame:
    """Mergeable per-event aggregates of a set of raw pump lines."""
    parsed = (
        parse_pump(raw)
        .withColumn("carbs", nan_to_null("bwz_carb_input"))
        .withColumn("bolus", nan_to_null("bolus_volume_delivered"))
        .withColumn("basal_rate", nan_to_null("basal_rate"))
        .withColumn("bg_input", nan_to_null("bg_input"))
    )
    return _partials(parsed, "event_id", PUMP_VALUES)


def merge_pump_partials(partials: DataFrame) -> DataFrame:
    """Clean pump events from any collection of partials."""
    return _finish_pump(_merge(partials, "event_id", PUMP_VALUES))


def _finish_pump(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("ts").isNotNull()).select(
        "event_id", *PUMP_VALUES,
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("first.uploaded_at").alias("first_uploaded_at"),
        "copies", "last_arrival",
    )


def clean_pump(raw: DataFrame) -> DataFrame:
    """One row per event_id with parsed time, values as sent (NaN as null) and lineage."""
    return _finish_pump(pump_partials(raw))


def readings_view(clean: DataFrame) -> DataFrame:
    """Analysis view of clean readings: adds ``day``."""
    return clean.select(
        "reading_id", "subject_id", "clinic_id", "ts", F.to_date("ts").alias("day"), "glucose", "sensor_serial",
    )


def pump_view(clean: DataFrame) -> DataFrame:
    """Analysis view of clean pump events: adds ``day``."""
    return clean.select(
        "event_id", "subject_id", "clinic_id", "ts", F.to_date("ts").alias("day"),
        "event_type", "alarm", "carbs", "bolus", "basal_rate", "bg_input",
    )


def pump_events(raw: DataFrame) -> DataFrame:
    """Analysis view of the pump log: one row per event_id with ``day``."""
    return pump_view(clean_pump(raw))


def quarantine_bad_time(raw: DataFrame, date_col: str, time_col: str) -> DataFrame:
    """Raw lines whose device date or time does not parse, with reason ``bad_time``."""
    return (
        raw.filter(device_timestamp(date_col, time_col).isNull())
        .withColumn("reason", F.lit("bad_time"))
    )
