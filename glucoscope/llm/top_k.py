"""Exact top-k inner products by no-random-access aggregation of sorted lists."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NEIGHBOURS = 5
BLOCK_ROWS, CHUNK_ROWS, AT_ONCE = 8192, 1024, 128
#: Once so few rows can still qualify, their scores are completed.
FEW = 64
#: The lists are read in so many equal parts, with the bounds renewed after each.
READS = 8


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """(query, row, score) of the ``k`` best rows of a block for each query, and ties with the last of them.

    Each component has a list of the rows in order of its value. All lists are read in step, from the top
    for positive query components and from the bottom for negative ones. What is read of a row gives its
    score's bounds: unread parts are at best the value last read and at worst the list's last one. Reading
    stops once at most a few rows have an upper bound that reaches the k-th best lower bound.
    """
    count = len(rows)
    order = np.argsort(-rows, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(count)[:, None], 0)
    ordered = np.take_along_axis(rows, order, 0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids[None, :]
    waiting = np.arange(len(queries))
    for step in range(1, READS + 1):
        depth = max(1, count * step // READS)
        top, bottom = ranks < depth, ranks >= count - depth
        bound = lambda unread_up, unread_down: (
            up[waiting] @ np.where(top, rows, unread_up).T + down[waiting] @ np.where(bottom, rows, unread_down).T
        )
        upper = bound(ordered[depth - 1], ordered[count - depth])
        lower = bound(ordered[-1], ordered[0])
        lower[own[waiting]] = upper[own[waiting]] = -np.inf
        bar = np.partition(lower, -k, axis=1)[:, -k] if count > k else np.full(len(waiting), -np.inf)
        open_rows = (upper >= bar[:, None]) & ~own[waiting]
        done = (open_rows.sum(1) <= FEW) | (depth == count)
        for at in np.flatnonzero(done):
            left = np.flatnonzero(open_rows[at])
            scores = rows[left] @ queries[waiting[at]]
            if len(left) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                left, scores = left[enough], scores[enough]
            best = np.lexsort((ids[left], -scores))[:k]
            yield query_ids[waiting[at]], ids[left[best]], scores[best].astype(np.int64)
        waiting = waiting[~done]
        if not len(waiting):
            break


def top_k(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; products must stay below 2^53.
    A query is not compared with its own id; ties go to the smaller id; null and empty vectors take no
    part, and only vectors of equal length are compared. Repeated ids count once, with their least vector.

    Rows are dealt into blocks and queries into chunks; each pair of them is one bounded group.
    """
    unique = lambda table: table.filter(F.size("vector") > 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries, rows = unique(queries), unique(rows)
    chunks = max(1, math.ceil(queries.count() / CHUNK_ROWS))
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    deal = lambda table, own, parts, other, others: table.withColumns({
        own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), "width": F.size("vector")
    }).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    keys = ["width", "chunk", "block"]
    left = deal(queries, "chunk", chunks, "block", blocks).groupBy(*keys)
    right = deal(rows, "block", blocks, "chunk", chunks).groupBy(*keys)

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and there.num_rows:
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(float)
            wanted, wanted_ids = matrix(asked), asked["vec_id"].to_numpy()
            block, ids = matrix(there), there["vec_id"].to_numpy()
            for low in range(0, len(wanted), AT_ONCE):
                found += best_in_block(wanted[low : low + AT_ONCE], wanted_ids[low : low + AT_ONCE], block, ids, k)
        column = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pa.table({
            "query_id": column([np.full(len(ids), query) for query, ids, _ in found]),
            "vec_id": column([ids for _, ids, _ in found]), "score": column([scores for _, _, scores in found]),
        })

    best = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings, by inner product of 1/256 steps, of every fiftieth one."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").filter(sound)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
