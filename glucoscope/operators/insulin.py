"""Insulin on board: bolus insulin still acting at each sensor reading.

A bolus keeps lowering glucose for hours after delivery. With a linear action
curve of duration D, a bolus of u units given at time b leaves
``u * (1 - (t - b) / D)`` units active at a time t with ``b <= t < b + D``,
and nothing afterwards. Insulin on board at a reading is the sum over the
subject's boluses, which helps explain a post-meal peak (too little insulin
on board) or a fall (insulin stacking).

The bolus-to-reading pairing is a range join. It runs as an equi-join on
(subject, time bucket as long as D): a reading falls in one bucket, a bolus's
action span touches at most two, so each bolus is copied at most twice and no
pair is produced twice, and a subject with a very long record is spread over
many buckets instead of one task.

The sum runs in exact decimal arithmetic (units to the micro-unit, times whole
seconds left), so insulin on board does not depend on the order in which
partitions deliver the terms; one division turns it into units at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import epoch_seconds

ACTION_MINUTES = 240


def boluses(pump: DataFrame) -> DataFrame:
    """Delivered boluses from the pump view: subject_id, event_id, bolus_ts, units (> 0)."""
    return pump.filter(F.col("bolus") > 0).select(
        "subject_id", "event_id", F.col("ts").alias("bolus_ts"), F.col("bolus").alias("units")
    )


def insulin_on_board(readings: DataFrame, doses: DataFrame, action_minutes: int = ACTION_MINUTES) -> DataFrame:
    """One row per reading: ``iob`` (units still active), ``active_boluses`` and ``last_bolus_minutes``.

    ``readings`` needs subject_id, reading_id, ts, glucose; ``doses`` comes from
    ``boluses``. A bolus given at the reading's time counts in full; readings
    with no bolus in the preceding action span get 0 and null.
    """
    width = action_minutes * 60
    b = (
        doses.select("subject_id", "units", epoch_seconds("bolus_ts").alias("_bs"))
        .withColumn("_bucket", F.explode(F.sequence(
            F.floor(F.col("_bs") / width), F.floor((F.col("_bs") + width - 1) / width)
        )))
    )
    r = readings.select(
        "subject_id", "reading_id", "ts", "glucose", epoch_seconds("ts").alias("_rs"),
    ).withColumn("_bucket", F.floor(F.col("_rs") / width))
    joined = r.join(
        b.withColumnRenamed("subject_id", "_bsub").withColumnRenamed("_bucket", "_bb"),
        (F.col("subject_id") == F.col("_bsub")) & (F.col("_bucket") == F.col("_bb"))
        & (F.col("_rs") >= F.col("_bs")) & (F.col("_rs") < F.col("_bs") + F.lit(width)),
        "left",
    )
    elapsed = F.col("_rs") - F.col("_bs")
    unit_seconds = F.col("units").cast("decimal(18,6)") * (F.lit(width) - elapsed)
    return joined.groupBy("subject_id", "_bucket", "reading_id", "ts", "glucose").agg(
        (F.coalesce(F.sum(unit_seconds).cast("double"), F.lit(0.0)) / F.lit(float(width))).alias("iob"),
        F.count("_bs").alias("active_boluses"),
        (F.min(elapsed) / F.lit(60.0)).alias("last_bolus_minutes"),
    ).drop("_bucket")
