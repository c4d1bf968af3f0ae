"""Descriptive glucose reports over the clean readings.

All reports start from the analysis view of ``ingest.readings`` (one row per
reading, parsed time, NaN as null) and aggregate with partial aggregation, so
each needs a single shuffle on its grouping keys. Series operations (gaps,
episodes) use the day-bucketed carries of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.config import READINGS_PER_DAY, READINGS_PER_WEEK
from glucoscope.functions.timeparse import seconds_between
from glucoscope.operators.quality import min_covered_readings
from glucoscope.operators.sequence import carry_last, running_sum
from glucoscope.runtime import cut_lineage

QUANTILE_ACCURACY = 10_000


def _narrow(readings: DataFrame) -> DataFrame:
    """The five columns the series reports need, written once.

    The day-bucketed carries read their input twice (in-day windows and the
    per-day summary), and a report chains several of them, so the lazily
    deduplicated readings would otherwise be scanned once per branch.
    """
    return cut_lineage(readings.select("subject_id", "day", "reading_id", "ts", "glucose"))


def _valid() -> F.Column:
    return F.col("glucose").isNotNull()


def daily_glucose_stats(readings: DataFrame) -> DataFrame:
    """Per subject and day: valid readings, mean, population sd, cv (%), min and max."""
    return (
        readings.groupBy("subject_id", "day")
        .agg(
            F.count("glucose").alias("valid"),
            F.avg("glucose").alias("mean"),
            F.stddev_pop("glucose").alias("sd"),
            F.min("glucose").alias("min"),
            F.max("glucose").alias("max"),
        )
        .withColumn("cv", F.try_divide(F.lit(100.0) * F.col("sd"), F.col("mean")))
        .select("subject_id", "day", "valid", "mean", "sd", "cv", "min", "max")
    )


def glucose_profile(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Ambulatory glucose profile: approximate quartiles of valid glucose per subject and hour of day."""
    q = F.percentile_approx("glucose", [0.25, 0.5, 0.75], accuracy)
    return (
        readings.filter(_valid())
        .groupBy("subject_id", F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("valid"), q.alias("_q"))
        .select("subject_id", "hour", "valid",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def clinic_glucose_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of valid glucose per clinic and month."""
    q = F.percentile_approx("glucose", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.filter(_valid())
        .groupBy("clinic_id", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("valid"), q.alias("_q"))
        .select("clinic_id", "month", "valid",
                F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def distinct_sensors(readings: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct sensors and subjects per clinic and week (weeks start on Monday).

    Theta sketches count exactly until they hold 2^log_entries values, and approximately beyond that.
    """
    distinct = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries))
    return readings.groupBy("clinic_id", F.date_trunc("week", "day").cast("date").alias("week")).agg(
        distinct("sensor_serial").alias("sensors"),
        distinct("subject_id").alias("subjects"),
    )


def sensor_wear_summary(readings: DataFrame, expected: int = READINGS_PER_DAY) -> DataFrame:
    """Per subject: monitored span, valid readings, wear percentage, sensors used and complete days."""
    daily = readings.groupBy("subject_id", "day").agg(
        F.count("glucose").alias("_valid"), F.count_if(~_valid()).alias("_nulls")
    )
    complete = (F.col("_valid") >= F.lit(min_covered_readings(expected))) & (F.col("_nulls") == 0)
    per_subject = daily.groupBy("subject_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("_valid").cast("long").alias("valid"), F.count_if(complete).alias("complete_days"),
    )
    sensors = (
        readings.filter(F.col("sensor_serial").isNotNull())
        .groupBy("subject_id", "sensor_serial").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("subject_id").agg(F.count(F.lit(1)).alias("sensors"))
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return (
        per_subject.join(sensors, "subject_id", "left")
        .select(
            "subject_id", "first_day", "last_day", span.alias("span_days"), "valid",
            (F.lit(100.0) * F.col("valid") / (F.lit(expected) * span)).alias("wear_pct"),
            F.coalesce(F.col("sensors"), F.lit(0)).cast("long").alias("sensors"),
            "complete_days",
        )
    )


def sensor_session_quality(readings: DataFrame) -> DataFrame:
    """Per subject and sensor serial: the session's span, data quality and time in range.

    Columns: first_ts, last_ts, days_worn, readings, valid, valid_pct,
    warmup_minutes (first reading to first valid one; null if none is valid),
    null_runs (runs of consecutive null readings, such as calibrations),
    in_range_pct (70-180 mg/dL among valid readings) and mean_glucose.
    Readings without a serial are left out. Run starts come from the
    day-bucketed carry, so a session of any length never sits in one task.
    """
    order = ["ts", "reading_id"]
    keys = ["subject_id", "sensor_serial"]
    r = readings.filter(F.col("sensor_serial").isNotNull()).select(
        "subject_id", "sensor_serial", "day", "reading_id", "ts", "glucose"
    )
    r = carry_last(r, keys, "day", order, F.struct(_valid().alias("v")), "_prev")
    run_start = ~_valid() & (F.col("_prev").isNull() | F.col("_prev.v"))
    g = F.col("glucose")
    stats = r.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"), F.count("glucose").alias("valid"),
        F.min(F.when(_valid(), F.col("ts"))).alias("_first_valid"),
        F.count_if(run_start).alias("null_runs"),
        F.count_if((g >= 70) & (g <= 180)).alias("_in_range"),
        F.avg("glucose").alias("mean_glucose"),
    )
    return stats.select(
        *keys, "first_ts", "last_ts",
        (seconds_between("first_ts", "last_ts") / F.lit(86400.0)).alias("days_worn"),
        "readings", "valid",
        (F.lit(100.0) * F.col("valid") / F.col("readings")).alias("valid_pct"),
        (seconds_between("first_ts", "_first_valid") / F.lit(60.0)).alias("warmup_minutes"),
        "null_runs",
        (F.lit(100.0) * F.try_divide(F.col("_in_range"), F.col("valid"))).alias("in_range_pct"),
        "mean_glucose",
    )


def glucose_rate_of_change(readings: DataFrame, max_step_seconds: int = 600) -> DataFrame:
    """Per subject and day: how fast glucose moved between consecutive valid readings.

    The rate (mg/dL per minute) of a valid reading is its change from the
    subject's previous valid reading, when that one is at most
    ``max_step_seconds`` earlier (and not at the same time). Rates are binned
    like CGM trend arrows: fast_rise > 2, rise (1, 2], steady [-1, 1],
    fall [-2, -1), fast_fall < -2. The previous valid reading comes from the
    day-bucketed carry, so no task holds a whole subject. ``day`` is the day
    of the later reading.
    """
    order = ["ts", "reading_id"]
    r = _narrow(readings)
    r = carry_last(r, ["subject_id"], "day", order, F.when(_valid(), F.struct("ts", "glucose")), "_prev")
    step = seconds_between(F.col("_prev.ts"), F.col("ts"))
    rate = (F.col("glucose") - F.col("_prev.glucose")) / (step / F.lit(60.0))
    pairs = r.filter(_valid() & F.col("_prev").isNotNull() & (step > 0) & (step <= max_step_seconds)).withColumn(
        "_rate", rate
    )
    v = F.col("_rate")
    return pairs.groupBy("subject_id", "day").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(v > 2).alias("fast_rise"),
        F.count_if((v > 1) & (v <= 2)).alias("rise"),
        F.count_if((v >= -1) & (v <= 1)).alias("steady"),
        F.count_if((v >= -2) & (v < -1)).alias("fall"),
        F.count_if(v < -2).alias("fast_fall"),
        F.max("_rate").alias("max_rise_rate"),
        F.min("_rate").alias("max_fall_rate"),
    )


def time_in_range_weekly(readings: DataFrame, per_week: int = READINGS_PER_WEEK) -> DataFrame:
    """Per subject and week: share of valid readings in range, below and above, and coverage."""
    g = F.col("glucose")
    valid = F.col("valid")
    return (
        readings.groupBy("subject_id", F.date_trunc("week", "day").cast("date").alias("week"))
        .agg(
            F.count("glucose").alias("valid"),
            F.count_if((g >= 70) & (g <= 180)).alias("_in"),
            F.count_if(g < 70).alias("_below"),
            F.count_if(g > 180).alias("_above"),
        )
        .select(
            "subject_id", "week", "valid",
            F.try_divide(F.lit(100.0) * F.col("_in"), valid).alias("in_range_pct"),
            F.try_divide(F.lit(100.0) * F.col("_below"), valid).alias("below_pct"),
            F.try_divide(F.lit(100.0) * F.col("_above"), valid).alias("above_pct"),
            (F.lit(100.0) * valid / F.lit(float(per_week))).alias("coverage_pct"),
        )
    )


def low_share_per_subject(readings: DataFrame) -> DataFrame:
    """Per subject with a valid reading: valid readings and the percentage below 70 mg/dL."""
    return (
        readings.groupBy("subject_id")
        .agg(F.count("glucose").alias("valid"), F.count_if(F.col("glucose") < 70).alias("_low"))
        .filter(F.col("valid") > 0)
        .select("subject_id", "valid", (F.lit(100.0) * F.col("_low") / F.col("valid")).alias("low_pct"))
    )


def top_subjects_per_clinic(per_subject: DataFrame, clinics: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` subjects of each clinic by low_pct (ties to the lower subject_id).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so a large clinic sends at most k rows per map task.
    """
    w = Window.partitionBy("clinic_id").orderBy(F.col("low_pct").desc(), F.col("subject_id").asc())
    return (
        per_subject.join(clinics, "subject_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("clinic_id", "rank", "subject_id", "valid", "low_pct")
    )


def sensor_gaps(readings: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between consecutive valid readings of a subject.

    Each reading learns the previous and the next valid reading's time through
    the bucketed carry; null readings strictly inside a gap are counted.
    """
    order = ["ts", "reading_id"]
    valid_ts = F.when(_valid(), F.col("ts"))
    r = _narrow(readings)
    r = carry_last(r, ["subject_id"], "day", order, valid_ts, "_prev_valid")
    r = carry_last(r, ["subject_id"], "day", order, valid_ts, "_next_valid", backward=True)
    long_gap = seconds_between("_prev_valid", "_next_valid") > F.lit(min_gap_seconds)
    inside = (
        r.filter(~_valid() & long_gap & (F.col("ts") > F.col("_prev_valid")) & (F.col("ts") < F.col("_next_valid")))
        .groupBy("subject_id", F.col("_prev_valid").alias("gap_start"))
        .agg(F.count(F.lit(1)).alias("null_rows"))
    )
    gaps = r.filter(_valid() & F.col("_next_valid").isNotNull()).select(
        "subject_id", F.col("ts").alias("gap_start"), F.col("_next_valid").alias("gap_end"),
        seconds_between("ts", "_next_valid").alias("gap_seconds"),
    ).filter(F.col("gap_seconds") > F.lit(min_gap_seconds))
    return gaps.join(inside, ["subject_id", "gap_start"], "left").select(
        "subject_id", "gap_start", "gap_end", "gap_seconds",
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("long").alias("null_rows"),
    )


def hypo_episodes(readings: DataFrame, threshold: float = 54.0, max_step_seconds: int = 600,
                  min_duration_seconds: int = 900) -> DataFrame:
    """Runs of consecutive readings below ``threshold`` lasting at least ``min_duration_seconds``.

    A run continues while each step to the next reading is at most
    ``max_step_seconds``; a null or a higher reading ends it. Runs are numbered
    by a bucketed running count of run starts, then aggregated.
    """
    order = ["ts", "reading_id"]
    low = F.coalesce(F.col("glucose") < F.lit(threshold), F.lit(False))
    r = _narrow(readings).withColumn("_low", low)
    r = carry_last(r, ["subject_id"], "day", order, F.struct(F.col("ts"), F.col("_low")), "_prev")
    continues = (
        F.col("_low") & F.col("_prev").isNotNull() & F.col("_prev._low")
        & (seconds_between(F.col("_prev.ts"), F.col("ts")) <= F.lit(max_step_seconds))
    )
    r = r.withColumn("_start", F.when(F.col("_low") & ~continues, 1).otherwise(0))
    r = running_sum(r, ["subject_id"], "day", order, "_start", "_run")
    return (
        r.filter("_low")
        .groupBy("subject_id", "_run")
        .agg(
            F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"), F.min("glucose").alias("nadir"),
        )
        .filter(seconds_between("start_ts", "end_ts") >= F.lit(min_duration_seconds))
        .select("subject_id", "start_ts", "end_ts", "readings", "nadir")
    )
