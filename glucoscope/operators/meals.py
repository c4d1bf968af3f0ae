"""Meals from the pump log and the sensor windows around them.

A meal is a bolus-wizard entry with a positive carb amount. A meal is isolated
when the subject's next meal comes more than two hours later; only the
following meal matters, so the last meal of a burst is kept. Around each
isolated meal we cut the readings from 30 minutes before to two hours after,
numbered by position: the position is an ordinal, so a null reading keeps its
place and a missing row shifts later readings left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.config import ISOLATION_MINUTES, WINDOW_AFTER_MINUTES, WINDOW_BEFORE_MINUTES
from glucoscope.functions.timeparse import seconds_between
from glucoscope.operators.sequence import carry_last, ordered_rank


def meal_events(pump: DataFrame) -> DataFrame:
    """Meals: pump events with ``carbs > 0`` (zero and null are not meals)."""
    return pump.filter(F.col("carbs") > 0).select(
        "subject_id", "event_id", F.col("ts").alias("meal_ts"), "carbs",
        F.to_date("ts").alias("meal_day"),
    )


def event_sequence(pump: DataFrame) -> DataFrame:
    """0-based rank of every pump event of a subject by time, ties by event_id."""
    return ordered_rank(pump, ["subject_id"], "day", ["ts", "event_id"], "seq")


def event_gaps(meals: DataFrame) -> DataFrame:
    """Seconds since the subject's previous meal and until the next; null at the ends."""
    order = ["meal_ts", "event_id"]
    with_prev = carry_last(meals, ["subject_id"], "meal_day", order, F.col("meal_ts"), "_prev_ts")
    with_next = carry_last(
        with_prev, ["subject_id"], "meal_day", order, F.col("meal_ts"), "_next_ts", backward=True
    )
    return (
        with_next.withColumn("gap_prev_seconds", seconds_between("_prev_ts", "meal_ts"))
        .withColumn("gap_next_seconds", seconds_between("meal_ts", "_next_ts"))
        .drop("_prev_ts", "_next_ts")
    )


def isolated_meals(meals: DataFrame, gap_minutes: int = ISOLATION_MINUTES) -> DataFrame:
    """Meals whose next meal is strictly more than ``gap_minutes`` later, or that have none."""
    gaps = event_gaps(meals)
    return gaps.filter(
        F.col("gap_next_seconds").isNull() | (F.col("gap_next_seconds") > F.lit(gap_minutes * 60))
    ).drop("gap_prev_seconds", "gap_next_seconds")


def _minute_of_epoch(ts) -> F.Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(t)).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)


def event_windows(
    meals: DataFrame,
    readings: DataFrame,
    before_minutes: int = WINDOW_BEFORE_MINUTES,
    after_minutes: int = WINDOW_AFTER_MINUTES,
) -> DataFrame:
    """Range join: readings with ``meal_ts - before <= ts < meal_ts + after`` of each meal.

    Spark has no range-join strategy, so both sides get a time bucket as long
    as the window. A reading falls in one bucket; a meal's window overlaps at
    most two, so each meal is copied once or twice, and the equi-join on
    (subject_id, bucket) tests each meal only against nearby readings. No pair
    is produced twice.
    """
    width = before_minutes + after_minutes
    lo = F.col("meal_ts") - F.make_dt_interval(mins=F.lit(before_minutes))
    hi = F.col("meal_ts") + F.make_dt_interval(mins=F.lit(after_minutes))
    m = (
        meals.select("subject_id", "event_id", "meal_ts", lo.alias("_lo"), hi.alias("_hi"))
        .withColumn(
            "_bucket",
            F.explode(F.sequence(
                F.floor(_minute_of_epoch("_lo") / width), F.floor(_minute_of_epoch("_hi") / width)
            )),
        )
    )
    r = readings.select(
        "subject_id", "reading_id", "ts", "glucose",
        F.floor(_minute_of_epoch("ts") / width).alias("_bucket"),
    )
    return (
        m.join(r, ["subject_id", "_bucket"])
        .filter((F.col("ts") >= F.col("_lo")) & (F.col("ts") < F.col("_hi")))
        .select("subject_id", "event_id", "meal_ts", "reading_id", "ts", "glucose")
    )


def window_positions(joined: DataFrame) -> DataFrame:
    """0-based position of each reading in its meal's window, by time then reading_id."""
    w = Window.partitionBy("subject_id", "event_id").orderBy("ts", "reading_id")
    return joined.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def window_shape(isolated: DataFrame, cells: DataFrame) -> DataFrame:
    """Per subject: ``n_meals`` (empty windows included) and ``width``, the longest window."""
    n = isolated.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_meals"))
    w = cells.groupBy("subject_id").agg((F.max("pos") + 1).cast("int").alias("width"))
    return n.join(w, "subject_id", "left").select(
        "subject_id", "n_meals", F.coalesce(F.col("width"), F.lit(0)).cast("int").alias("width")
    )


def window_matrix(isolated: DataFrame, cells: DataFrame, shape: DataFrame) -> DataFrame:
    """One null-padded glucose vector of the subject's width per isolated meal."""
    per_meal = cells.groupBy("subject_id", "event_id").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "glucose"))).alias("_cells")
    )
    width = F.col("width")
    positions = F.when(width > 0, F.sequence(F.lit(0), width - 1)).otherwise(F.array().cast("array<int>"))
    return (
        isolated.select("subject_id", "event_id", "meal_ts")
        .join(shape.select("subject_id", "width"), "subject_id")
        .join(per_meal, ["subject_id", "event_id"], "left")
        .select(
            "subject_id", "event_id", "meal_ts",
            F.transform(positions, lambda i: F.try_element_at(F.col("_cells"), i)).alias("values"),
        )
    )


def postprandial_response(
    isolated: DataFrame,
    readings: DataFrame,
    before_minutes: int = WINDOW_BEFORE_MINUTES,
    after_minutes: int = WINDOW_AFTER_MINUTES,
) -> DataFrame:
    """Per isolated meal: baseline before eating, peak within the window after it, and time to peak.

    baseline is the last valid reading in [meal - before, meal]; peak the highest
    valid reading in (meal, meal + after], reached first after peak_minutes.
    Uses the same bucketed range join as ``event_windows``.
    """
    width = before_minutes + after_minutes
    lo = F.col("meal_ts") - F.make_dt_interval(mins=F.lit(before_minutes))
    hi = F.col("meal_ts") + F.make_dt_interval(mins=F.lit(after_minutes))
    m = isolated.select(
        "subject_id", "event_id", "meal_ts", "carbs", lo.alias("_lo"), hi.alias("_hi")
    ).withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(_minute_of_epoch("_lo") / width), F.floor(_minute_of_epoch("_hi") / width))),
    )
    r = readings.filter(F.col("glucose").isNotNull()).select(
        "subject_id", "reading_id", "ts", "glucose", F.floor(_minute_of_epoch("ts") / width).alias("_bucket")
    )
    near = m.join(r, ["subject_id", "_bucket"]).filter((F.col("ts") >= F.col("_lo")) & (F.col("ts") <= F.col("_hi")))
    pre = F.col("ts") <= F.col("meal_ts")
    post = F.col("ts") > F.col("meal_ts")
    stats = near.groupBy("subject_id", "event_id").agg(
        F.max_by("glucose", F.when(pre, F.struct("ts", "reading_id"))).alias("baseline"),
        F.max(F.when(post, F.col("glucose"))).alias("peak"),
        F.min_by("ts", F.when(post, F.struct(-F.col("glucose"), F.col("ts")))).alias("_peak_ts"),
    )
    return (
        isolated.select("subject_id", "event_id", "meal_ts", "carbs")
        .join(stats, ["subject_id", "event_id"], "left")
        .select(
            "subject_id", "event_id", "carbs", "baseline", "peak",
            (seconds_between("meal_ts", "_peak_ts") / F.lit(60.0)).alias("peak_minutes"),
            (F.col("peak") - F.col("baseline")).alias("rise"),
        )
    )
