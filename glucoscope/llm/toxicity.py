"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.sampling import fit_in_task, labelled_texts
from glucoscope.llm.text import NOT_ALPHANUMERIC, combine, with_text_columns, word_hashes

BUCKET_BITS = 20
MAX_LABELLED_ROWS = 10_000
TOXIC_AT = 0.5


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by feature bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each distinct word, word pair and word pair with one word between in each text."""
    words, first = word_hashes(texts, NOT_ALPHANUMERIC)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams, rows = [words], [owner]
    for gap in (1, 2):
        together = owner[:-gap] == owner[gap:]
        grams.append(combine(words[:-gap][together], words[gap:][together] + np.uint64(gap)))
        rows.append(owner[:-gap][together])
    return np.concatenate(rows), (np.concatenate(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def ftrl(
    examples: list[np.ndarray], labels: np.ndarray, epochs: int = 8, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 1.25, l2: float = 0.1, seed: int = 0,
) -> SparseModel:
    """Follow the regularised leader: each coordinate has its own rate, and L1 keeps weak ones at exactly zero.

    ``l1`` is in standard deviations of the gradient sum that a feature unrelated to the labels would gather.
    """
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)
    intercept = 1 << BUCKET_BITS
    share = labels.mean() if len(labels) else 0.0
    penalty = np.full(len(z), l1 * np.sqrt(len(labels) * share * (1 - share)))
    penalty[intercept] = 0.0

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], intercept)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[:-1])
    return SparseModel(kept, w[kept], float(w[-1]))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> SparseModel:
    """Train on at most about ``max_rows`` labelled documents (whole texts), in one task.

    Rows without a label take no part; a null text is an empty one. With no labelled rows every score is 0.5.
    """

    def train(sample: pa.Table) -> pa.Table:
        examples = []
        for batch in sample.to_batches(max_chunksize=256):
            rows, buckets = features(batch.column("text"))
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(1, len(batch)))
            examples += [np.unique(own).astype(np.int32) for own in np.split(buckets[order], ends)]
        model = ftrl(examples, sample["label"].to_numpy())
        return pa.table({"bucket": np.append(model.buckets, -1), "weight": np.append(model.weights, model.intercept)})

    rows = fit_in_task(labelled_texts(documents, labels, "toxic", max_rows), train, "bucket long, weight double")
    weights = {row.bucket: row.weight for row in rows}
    intercept = weights.pop(-1, 0.0)
    return SparseModel(np.array(list(weights), np.int64), np.array(list(weights.values()), float), intercept)


def with_toxicity(docs: DataFrame, model: SparseModel, drop_text: bool = False, into: str = "score") -> DataFrame:
    """``docs`` with a score in column ``into`` (0 to 1, higher: likelier toxic); null and empty texts get the intercept's score."""

    def score(texts: pa.Array) -> list:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[model.buckets] = model.weights
        rows, buckets = features(texts)
        hit = np.flatnonzero(table[buckets])
        seen = np.unique(rows[hit] << BUCKET_BITS | buckets[hit])
        total = np.bincount(seen >> BUCKET_BITS, table[seen & ((1 << BUCKET_BITS) - 1)], len(texts)) + model.intercept
        return [1 / (1 + np.exp(-np.clip(total, -35, 35)))]

    return with_text_columns(docs, "text", f"`{into}` double", score, drop_text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled four fifths of the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(documents, labels.filter(~held_out))
    scored = with_toxicity(documents.select("doc_id", "text"), model, drop_text=True)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
