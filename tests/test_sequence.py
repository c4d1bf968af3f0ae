"""Day-bucketed ranks, running sums and carries equal plain whole-key windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from glucoscope.operators.sequence import carry_last, global_index, ordered_rank, running_sum


def _series(spark, n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9))
        v = None if rnd.random() < 0.4 else float(rnd.randrange(100))
        rows.append((rnd.randrange(3), i, ts, ts.date(), v, rnd.randrange(2)))
    return spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, day date, v double, flag int")


def test_rank_and_running_sum_match_whole_key_windows(spark):
    df = _series(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", (F.row_number().over(w) - 1).alias("r"),
                     F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    got = running_sum(ordered_rank(df, ["k"], "day", ["ts", "id"], "r"), ["k"], "day", ["ts", "id"], "flag", "s")
    assert sorted(got.select("id", "r", "s").collect()) == sorted(want.collect())


def test_carry_last_both_directions(spark):
    df = _series(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    wd = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("id").desc())
    want = df.select(
        "id",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"),
        F.last("v", ignorenulls=True).over(wd.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
    )
    got = carry_last(df, ["k"], "day", ["ts", "id"], F.col("v"), "p")
    got = carry_last(got, ["k"], "day", ["ts", "id"], F.col("v"), "n", strict=False, backward=True)
    assert sorted(got.select("id", "p", "n").collect()) == sorted(want.collect())


def test_global_index_is_a_dense_order(spark):
    df = _series(spark).repartition(7)
    got = global_index(df, ["ts", "id"], "g").orderBy("g").collect()
    assert [r.g for r in got] == list(range(len(got)))
    keys = [(r.ts, r.id) for r in got]
    assert keys == sorted(keys)
