"""Pump-log reports: alarms, daily insulin and carbs, basal and bolus shares, and the automatic-mode marker audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.config import AUTO_MODE_MARKER
from glucoscope.functions.labels import collapse_blanks, upper_trim
from glucoscope.functions.timeparse import epoch_seconds
from glucoscope.operators.sequence import carry_last


def alarm_summary(pump: DataFrame) -> DataFrame:
    """Monthly distinct alarm events per subject and alarm kind (case and blanks folded)."""
    return (
        pump.filter(F.col("alarm").isNotNull())
        .groupBy(
            "subject_id", F.trunc("day", "month").alias("month"), collapse_blanks("alarm").alias("alarm_kind")
        )
        .agg(F.count_distinct("event_id").alias("alarms"))
    )


def daily_insulin_carbs(pump: DataFrame) -> DataFrame:
    """Per subject and day: carbs entered, meals, bolus insulin, corrections and mean finger-stick."""
    carbs = F.col("carbs")
    return pump.groupBy("subject_id", "day").agg(
        F.coalesce(F.sum(F.when(carbs > 0, carbs)), F.lit(0.0)).alias("carbs"),
        F.count_if(carbs > 0).alias("meals"),
        F.coalesce(F.sum("bolus"), F.lit(0.0)).alias("bolus_units"),
        F.count_if(carbs == 0).alias("corrections"),
        F.avg("bg_input").alias("mean_bg"),
    )


def total_daily_insulin(pump: DataFrame) -> DataFrame:
    """Per subject and calendar day of the log: hours with a known basal rate, basal and bolus units, and the basal share.

    A basal rate holds until the subject's next one, the last one until the end of the subject's log. Of rates set
    at the same time the one with the highest event_id counts. Units are summed as exact decimals, so the result
    does not depend on the order of the rows.
    """
    set_rate = (F.col("event_type") == "BASAL") & F.col("basal_rate").isNotNull()
    rates = pump.filter(set_rate).groupBy("subject_id", "day", "ts").agg(F.max_by("basal_rate", "event_id").alias("rate"))
    daily = pump.groupBy("subject_id", "day").agg(
        F.sum(F.col("bolus").cast("decimal(18,6)")).cast("double").alias("_bolus"), F.max("ts").alias("_last")
    )
    logs = daily.groupBy("subject_id").agg(
        F.min("day").alias("_from"), F.max("day").alias("_to"), F.max("_last").alias("_log_end")
    )
    spans = carry_last(rates, ["subject_id"], "day", ["ts"], F.col("ts"), "_next", backward=True).join(logs, "subject_id")
    until = F.coalesce("_next", "_log_end")
    midnight = F.unix_date("day").cast("long") * 86400
    seconds = F.least(F.col("_until"), midnight + 86400) - F.greatest(F.col("_since"), midnight)
    basal = (
        spans.select(
            "subject_id", "rate", epoch_seconds("ts").alias("_since"), epoch_seconds(until).alias("_until"),
            F.explode(F.sequence(F.col("day"), F.to_date(until))).alias("day"),
        )
        .withColumn("_seconds", seconds).filter("_seconds > 0").groupBy("subject_id", "day")
        .agg(
            (F.sum("_seconds") / 3600).alias("_hours"),
            (F.sum(F.col("rate").cast("decimal(18,6)") * F.col("_seconds").cast("int")).cast("double") / 3600).alias("basal_units"),
        )
    )
    days = logs.select("subject_id", F.explode(F.sequence("_from", "_to")).alias("day"))
    total = F.col("basal_units") + F.col("bolus_units")
    return (
        days.join(basal, ["subject_id", "day"], "left").join(daily, ["subject_id", "day"], "left")
        .withColumns({"basal_hours": F.coalesce("_hours", F.lit(0.0)), "bolus_units": F.coalesce("_bolus", F.lit(0.0))})
        .select(
            "subject_id", "day", "basal_hours", "basal_units", "bolus_units", total.alias("total_units"),
            F.try_divide(100 * F.col("basal_units"), total).alias("basal_pct"),
        )
    )


def marker_audit(patients: DataFrame, pump: DataFrame, marker: str = AUTO_MODE_MARKER) -> DataFrame:
    """Per patient: exact automatic-mode markers, look-alike texts and a status.

    A look-alike differs from the marker but equals it once trimmed and
    upper-cased; reports ignore it, so a look-alike before the first exact
    marker (or without any) is flagged.
    """
    alarm = F.col("alarm")
    exact = alarm == F.lit(marker)
    alike = (alarm != F.lit(marker)) & (upper_trim(alarm) == F.lit(marker))
    per_subject = (
        pump.filter(exact | alike)
        .groupBy("subject_id")
        .agg(
            F.count_distinct(F.when(exact, F.col("event_id"))).alias("exact_markers"),
            F.count_distinct(F.when(alike, F.col("event_id"))).alias("lookalikes"),
            F.min(F.when(exact, F.col("ts"))).alias("_first_exact"),
            F.min(F.when(alike, F.col("ts"))).alias("_first_alike"),
        )
    )
    exact_n = F.coalesce(F.col("exact_markers"), F.lit(0)).cast("long")
    alike_n = F.coalesce(F.col("lookalikes"), F.lit(0)).cast("long")
    before = F.coalesce(
        (F.col("_first_alike") < F.col("_first_exact"))
        | ((alike_n > 0) & F.col("_first_exact").isNull()),
        F.lit(False),
    )
    return (
        patients.select("subject_id").join(per_subject, "subject_id", "left")
        .select(
            "subject_id", exact_n.alias("exact_markers"), alike_n.alias("lookalikes"),
            before.alias("first_lookalike_before_switch"),
            F.when(exact_n == 0, F.lit("no_marker")).when(alike_n > 0, F.lit("ambiguous"))
            .otherwise(F.lit("ok")).alias("status"),
        )
    )
