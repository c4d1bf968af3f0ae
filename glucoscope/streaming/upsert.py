"""Upsert arriving device exports into the clean readings and pump tables.

Exports are applied in arrival order, grouped into arrival windows (one batch
per ``window_days`` of arrival time). Each batch merges its lines into the
table keyed on reading_id (or event_id): a new key is inserted, a known key
gets its copies increased and keeps the lineage of its earliest-arriving copy.
Applied uploads are recorded in the commit log, so a stopped job resumes with
the first upload it had not committed, and never applies one twice. The merge
rule is associative and commutative, so the table always equals a full rebuild
over the same lines, whatever the grouping or order of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoscope.operators import ingest
from glucoscope.runtime import cut_lineage
from glucoscope.streaming.merge_log import MergeLog

_FIRST = T.StructType([T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("upload_id", T.LongType())])


def _partial_schema(key: str, values: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(
        [T.StructField(key, T.LongType())]
        + [T.StructField(n, t) for n, t in values]
        + [
            T.StructField("first", _FIRST),
            T.StructField("copies", T.LongType()),
            T.StructField("last_arrival", T.TimestampNTZType()),
        ]
    )


READING_PARTIALS = _partial_schema("reading_id", [
    ("subject_id", T.LongType()), ("clinic_id", T.LongType()), ("ts", T.TimestampNTZType()),
    ("glucose", T.DoubleType()), ("isig", T.DoubleType()), ("sensor_serial", T.StringType()),
])

PUMP_PARTIALS = _partial_schema("event_id", [
    ("subject_id", T.LongType()), ("clinic_id", T.LongType()), ("ts", T.TimestampNTZType()),
    ("event_type", T.StringType()), ("alarm", T.StringType()), ("carbs", T.DoubleType()),
    ("bolus", T.DoubleType()), ("basal_rate", T.DoubleType()), ("bg_input", T.DoubleType()),
    ("notes", T.StringType()),
])


class KeyedTable:
    """How one kind of export line becomes mergeable partial rows."""

    def __init__(self, partials: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 schema: T.StructType, date_col: str, time_col: str, quarantine_schema: T.StructType):
        self.partials = partials
        self.merge = merge
        self.schema = schema
        self.date_col = date_col
        self.time_col = time_col
        self.quarantine_schema = quarantine_schema

    def quarantine(self, raw: DataFrame) -> DataFrame:
        return ingest.quarantine_bad_time(raw, self.date_col, self.time_col)

    def apply(self, log: MergeLog, batch: str, raw: DataFrame, units: DataFrame | None = None) -> str:
        """Write one batch of raw lines as partial rows (and its quarantine) and commit it."""
        return log.append(batch, self.partials(raw), units, extra={"quarantine": self.quarantine(raw)})

    def current(self, log: MergeLog) -> DataFrame:
        """The merged table: one row per key over every committed batch."""
        return self.merge(log.read(self.schema))

    def quarantined(self, log: MergeLog) -> DataFrame:
        return log.read(self.quarantine_schema, part="quarantine")


def _with_reason(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])


def readings_table() -> KeyedTable:
    from glucoscope.sources.tables import CGM_READINGS
    return KeyedTable(
        ingest.reading_partials, ingest.merge_reading_partials, READING_PARTIALS,
        "reading_date", "reading_time", _with_reason(CGM_READINGS),
    )


def pump_table() -> KeyedTable:
    from glucoscope.sources.tables import PUMP_EVENTS
    return KeyedTable(
        ingest.pump_partials, ingest.merge_pump_partials, PUMP_PARTIALS,
        "event_date", "event_time", _with_reason(PUMP_EVENTS),
    )


def split_by_arrival(raw: DataFrame, window_days: int = 7) -> list[tuple[int, DataFrame]]:
    """The lines of each arrival window, in order of arrival, with the window's number.

    All lines are written once, split by window, so that each window is read on its own and not by a scan of all.
    """
    window = F.floor(F.unix_date(F.to_date("uploaded_at")) / F.lit(window_days))
    split = cut_lineage(raw.withColumn("arrival_window", window), "arrival_window")
    windows = [r["arrival_window"] for r in split.select("arrival_window").distinct().orderBy("arrival_window").collect()]
    return [(w, split.filter(F.col("arrival_window") == w).drop("arrival_window")) for w in windows if w is not None]


def upsert_exports(
    spark: SparkSession, raw: DataFrame, root: str, table: KeyedTable,
    window_days: int = 7, max_batches: int | None = None,
) -> MergeLog:
    """Apply the not yet applied uploads of ``raw`` to the table at ``root``, in arrival order.

    ``max_batches`` stops after that many batches, as a stop in the middle of
    the work would; calling again resumes. The driver only sees the list of
    pending arrival windows, which the calendar bounds.
    """
    log = MergeLog(spark, root)
    applied = log.applied_units().withColumnRenamed("unit", "upload_id")
    pending = split_by_arrival(raw.join(applied, "upload_id", "left_anti").select(*raw.columns), window_days)
    for i, (w, batch) in enumerate(pending):
        if max_batches is not None and i >= max_batches:
            break
        units = batch.select(F.col("upload_id").alias("unit")).distinct()
        table.apply(log, f"arrival-{int(w):08d}-{uuid.uuid4().hex[:8]}", batch, units)
    return log
