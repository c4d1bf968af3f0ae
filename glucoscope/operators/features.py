"""Meal-response features, carb bins and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.config import CARB_BIN_EDGES


def window_stats(imputed: DataFrame) -> DataFrame:
    """Per meal: mean of the filled values and the peak ratio, max over the value at position 0.

    The peak ratio is null when position 0 was dropped or its value is null or 0.
    """
    start = F.max(F.when(F.col("pos") == 0, F.col("glucose")))
    return imputed.groupBy("subject_id", "event_id").agg(
        F.avg("glucose").alias("mean_glucose"),
        F.try_divide(F.max("glucose"), F.when(start != 0, start)).alias("peak_ratio"),
    )


def meal_amount_range(meals: DataFrame) -> DataFrame:
    """Per subject: smallest and largest carbs and the number of meals."""
    return meals.groupBy("subject_id").agg(
        F.min("carbs").alias("min_carbs"), F.max("carbs").alias("max_carbs"),
        F.count(F.lit(1)).alias("meals"),
    )


def bin_amounts(carbs: str = "carbs", edges: Sequence[float] = CARB_BIN_EDGES) -> F.Column:
    """Right-closed carb bin: ``carbs <= edges[0]`` is 0, ..., above the last edge is ``len(edges)``."""
    c = F.col(carbs)
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(c <= F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def standardize(points: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Z-score each column over all rows with the population deviation; constant columns become 0.

    The means and deviations form one aggregate row, which is brought to the
    driver (two numbers per column) and inlined as literals.
    """
    stats = points.agg(*[
        f(c).alias(f"{name}_{c}") for c in cols for name, f in (("mean", F.avg), ("sd", F.stddev_pop))
    ]).first()
    out = points
    for c in cols:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        if mean is None:
            z = F.lit(None).cast("double")
        elif not sd:
            z = F.lit(0.0)
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"{c}{suffix}", z)
    return out


def standardize_by(points: DataFrame, cols: Sequence[str], groups: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Z-score each column within each group (population deviation; constant columns become 0)."""
    stats = points.groupBy(*groups).agg(*[
        f(c).alias(f"_{name}_{c}") for c in cols for name, f in (("mean", F.avg), ("sd", F.stddev_pop))
    ])
    out = points.join(stats, list(groups))
    for c in cols:
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(sd.isNull(), F.lit(None).cast("double"))
            .when(sd == 0, F.lit(0.0))
            .otherwise((F.col(c) - F.col(f"_mean_{c}")) / sd),
        )
    return out.drop(*[f"_{n}_{c}" for c in cols for n in ("mean", "sd")])
