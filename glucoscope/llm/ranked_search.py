"""Ranked lexical search of whole texts by accumulator-limited term-at-a-time evaluation."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from glucoscope.llm.text import NOT_ALPHANUMERIC, with_text_columns, word_hashes
from glucoscope.runtime import cut_lineage

TOP = 50
#: Length correction in percent: half of a text's relative length counts.
LENGTH_PERCENT = 50
#: Bytes of query texts whose terms are searched for in one pass; more queries take more passes.
PASS_BYTES = 1 << 25


@dataclass(frozen=True)
class Queries:
    """Queries of one pass: their ids, the sorted hashes of all their terms, and the places of each query's terms."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def read_queries(items: DataFrame, key: str = "item_id") -> Queries:
    """The terms of a bounded table of ``(key, text)``; rows that share a key are one query."""
    rows = items.select(F.col(key).cast("long"), "text").toArrow().combine_chunks()
    hashes, first = word_hashes(pa.array(rows["text"].to_pylist(), pa.string()), NOT_ALPHANUMERIC)
    owner = np.repeat(rows[key].to_numpy(), np.diff(first))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    ids = np.unique(owner)
    return Queries(ids, vocabulary, [np.unique(place[owner == i]) for i in ids])


def index_texts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)``: words of each text, and how often it holds which terms of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(texts: pa.Array) -> list:
        known = shared.value
        words, first = word_hashes(texts, NOT_ALPHANUMERIC)
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        found = known[at] == words
        keys, counts = np.unique(owner[found] * len(known) + at[found], return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys % len(known), counts)]
        return [np.diff(first), *lists]

    fields = "n long, terms array<int>, counts array<int>"
    return cut_lineage(with_text_columns(docs.select("doc_id", "text"), "text", fields, count, drop_text=True))


def _postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of all entries of some indexed texts."""
    terms = batch.column("terms")
    rows = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
    return rows, terms.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()


def holders(index: DataFrame, size: int) -> np.ndarray:
    """How many indexed texts hold each of ``size`` terms."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    rows = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by ascending id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(row, score) of every row that may be among the ``k`` highest of ``size`` rows and reach ``least``.

    ``lists`` holds each term's rows, ascending, with their gains, the rarest term first. A row gets an
    accumulator when a term meets it first. Once all unread terms together cannot lift a new row to the
    k-th best partial score, no more accumulators are made and the present ones are completed.
    """
    most = np.array([gains.max() if len(gains) else 0 for _, gains in lists], np.int64)
    unread = np.append(most[::-1].cumsum()[::-1], 0)
    partial, step = np.zeros(size, np.int64), 0
    while step < len(lists):
        if unread[step] < least:
            break
        if step and np.count_nonzero(partial) >= k and unread[step] < np.partition(partial, size - k)[size - k]:
            break
        rows, gains = lists[step]
        partial[rows] += gains
        step += 1
    rows = np.flatnonzero(partial)
    scores = partial[rows]
    for others, gains in lists[step:]:
        if len(others) and len(rows):
            at = np.minimum(np.searchsorted(others, rows), len(others) - 1)
            scores += np.where(others[at] == rows, gains[at], 0)
    return rows, scores


def search(index: DataFrame, queries: Queries, k: int = TOP) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best of the indexed texts for each query.

    Each task evaluates its texts in blocks and keeps only the best ``k`` for each query, whose last score
    limits the accumulators of later blocks; the tasks' winners are then ranked together.
    """
    size = len(queries.vocabulary)
    texts, words = index.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = holders(index, size)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    orders = [terms[np.argsort(df[terms], kind="stable")] for terms in queries.terms]
    shared = index.sparkSession.sparkContext.broadcast((queries.ids, weights, orders))

    def evaluate(batches):
        ids, weights, orders = shared.value
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        for batch in batches:
            doc_ids, n = (batch.column(name).to_numpy() for name in ("doc_id", "n"))
            rows, terms, counts = _postings(batch)
            order = np.argsort(terms, kind="stable")
            rows, terms, counts = rows[order], terms[order], counts[order].astype(np.int64)
            length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * n * texts) // max(words, 1)
            gains = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length[rows]))
            ends = np.searchsorted(terms, np.arange(size + 1))
            for i, order in enumerate(orders):
                scores, docs = kept[i]
                lists = [(rows[ends[t] : ends[t + 1]], gains[ends[t] : ends[t + 1]]) for t in order.tolist()]
                found, totals = accumulate(lists, len(n), k, int(scores[-1]) if len(scores) == k else 0)
                scores, docs = np.append(scores, totals), np.append(docs, doc_ids[found])
                top = best(scores, docs, k)
                kept[i] = scores[top], docs[top]
        sizes = [len(scores) for scores, _ in kept]
        arrays = [np.repeat(ids, sizes), *(np.concatenate([pair[j] for pair in kept]) for j in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], names=["query_id", "doc_id", "score"])

    found = index.select("doc_id", "n", "terms", "counts").mapInArrow(evaluate, "query_id long, doc_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def ranked_texts(docs: DataFrame, items: DataFrame, k: int = TOP, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each item the ``k`` documents that match its words best.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z as a-z. Rare
    words weigh more, repeats count less and less, and long texts have to repeat words more often. Equal
    scores go by ascending doc_id. Null texts and those without words match nothing; rows without an id
    cannot be named and take no part. Rows that share an item_id are one query; repeated documents each
    take a rank. Query texts beyond ``pass_bytes`` are searched for in several passes over the documents.
    """
    spark = docs.sparkSession
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes, results = max(1, -(-size // pass_bytes)), []
    for i in range(passes):
        part = items if passes == 1 else items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        queries = read_queries(part)
        if len(queries.ids):
            found = search(index_texts(docs, queries.vocabulary), queries, k)
            results.append(found.withColumnRenamed("query_id", "item_id"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_texts(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
