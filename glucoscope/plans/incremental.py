"""Incremental jobs that apply device exports one arrival window at a time.

Each job reads the raw table, groups its lines by upload, and merges the
uploads into a keyed clean table in order of arrival, recording what it has
applied; the result equals the full rebuild of ``ingest.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucoscope.operators import ingest
from glucoscope.runtime import fresh_folder
from glucoscope.sources.tables import read_pump_raw, read_readings_raw
from glucoscope.streaming import upsert


def cgm_upsert_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                     max_batches: int | None = None) -> DataFrame:
    """Upsert every export's readings into the clean readings table, resuming from ``state_dir``."""
    root = state_dir or fresh_folder(spark, "cgm-upsert")
    table = upsert.readings_table()
    log = upsert.upsert_exports(spark, read_readings_raw(spark, source_dir), root, table, max_batches=max_batches)
    return table.current(log).select(*ingest.READING_COLUMNS)


def pump_upsert_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                      max_batches: int | None = None) -> DataFrame:
    """Upsert every export's pump lines into the clean event table, resuming from ``state_dir``."""
    root = state_dir or fresh_folder(spark, "pump-upsert")
    table = upsert.pump_table()
    log = upsert.upsert_exports(spark, read_pump_raw(spark, source_dir), root, table, max_batches=max_batches)
    return table.current(log).select(*ingest.PUMP_COLUMNS)
