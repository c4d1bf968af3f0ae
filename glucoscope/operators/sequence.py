"""Ordered operations over long per-subject series without whole-subject tasks.

A plain ``Window.partitionBy("subject_id")`` sends every row of a subject to one
task. A subject's series can be very long, so these helpers split it into time
buckets (normally the device day): the window runs per (subject, bucket), and a
small per-bucket summary, whose size is bounded by the calendar rather than by
the number of rows, carries state from one bucket to the next. The first order
column must not decrease with the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.runtime import cut_lineage


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def ordered_rank(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], name: str = "seq"
) -> DataFrame:
    """0-based rank of each row among the rows of its ``keys``, ordered by ``order``.

    Equal to ``row_number() - 1`` over ``partitionBy(keys).orderBy(order)`` when
    ``order`` is unique within the keys.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(*_order(order, False))
    ranked = df.withColumn("_local_rank", F.row_number().over(local) - 1)
    sizes = ranked.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, bucket, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranked.join(offsets, [*keys, bucket])
        .withColumn(name, (F.col("_local_rank") + F.col("_offset")).cast("long"))
        .drop("_local_rank", "_offset")
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Inclusive running sum of ``value`` over the rows of ``keys`` in ``order``."""
    keys = list(keys)
    local = (
        Window.partitionBy(*keys, bucket).orderBy(*_order(order, False))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = df.withColumn("_local_sum", F.sum(value).over(local))
    totals = summed.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket, F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset")
    )
    return (
        summed.join(offsets, [*keys, bucket])
        .withColumn(name, F.col("_local_sum") + F.col("_offset"))
        .drop("_local_sum", "_offset")
    )


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: Column,
    name: str,
    *,
    strict: bool = True,
    backward: bool = False,
) -> DataFrame:
    """For each row, the last non-null ``value`` before it (or at it, unless ``strict``).

    With ``backward`` the direction flips: the first non-null value after the row.
    ``value`` may be a struct, so one pass can carry a time and a reading together.
    Equal to ``last(value, ignorenulls=True)`` over a running frame of the whole
    key, but every window runs per (key, bucket) and uses a running frame, which
    Spark evaluates in linear time.
    """
    keys = list(keys)
    end = -1 if strict else 0
    local = (
        Window.partitionBy(*keys, bucket).orderBy(*_order(order, backward))
        .rowsBetween(Window.unboundedPreceding, end)
    )
    staged = df.withColumn("_carry_value", value)
    with_local = staged.withColumn("_carry_local", F.last("_carry_value", ignorenulls=True).over(local))
    order_key = F.struct(*[F.col(c) for c in order])
    ranked = F.when(F.col("_carry_value").isNotNull(), order_key)
    pick = F.min_by if backward else F.max_by
    edges = staged.groupBy(*keys, bucket).agg(pick("_carry_value", ranked).alias("_edge"))
    across = (
        Window.partitionBy(*keys)
        .orderBy(F.col(bucket).desc() if backward else F.col(bucket).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = edges.select(*keys, bucket, F.last("_edge", ignorenulls=True).over(across).alias("_carry_in"))
    return (
        with_local.join(carried, [*keys, bucket])
        .withColumn(name, F.coalesce(F.col("_carry_local"), F.col("_carry_in")))
        .drop("_carry_value", "_carry_local", "_carry_in")
    )


def global_index(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """0-based position of each row in ``order`` over the whole table, with no single-task sort.

    Range-partitions and sorts the rows, materialises them, then adds to each
    row's position inside its partition the sizes of the partitions before it.
    The offsets table has one row per partition, so broadcasting it is safe.
    """
    ranged = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_gi_part", F.spark_partition_id())
        .withColumn("_gi_mono", F.monotonically_increasing_id())
    )
    sizes = ranged.groupBy("_gi_part").agg(F.count(F.lit(1)).alias("_gi_n"), F.min("_gi_mono").alias("_gi_first"))
    before = Window.orderBy("_gi_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_gi_part", "_gi_first", F.coalesce(F.sum("_gi_n").over(before), F.lit(0)).alias("_gi_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_gi_part")
        .withColumn(name, (F.col("_gi_offset") + F.col("_gi_mono") - F.col("_gi_first")).cast("long"))
        .drop("_gi_part", "_gi_mono", "_gi_first", "_gi_offset")
    )
