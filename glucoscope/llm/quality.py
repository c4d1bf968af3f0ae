"""Quality scores learned from trusted positives and unlabelled text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.sampling import bounded_sample
from glucoscope.llm.text import gram_counts, with_text_columns
from glucoscope.runtime import cut_lineage

BUCKETS = 4096
ORDER = 3
#: Labelled positives that training uses at most; their ids are broadcast.
MAX_TRUSTED = 1_000_000
DECAY = 1e-5
#: Score levels by which the class prior is estimated.
LEVELS = 2_000
#: A stored profile: the buckets that a text has, with the square root of each one's share.
PROFILE = np.dtype([("bucket", "<u2"), ("share", "<f2")])
KEEP_AT = 0.7


def _classes() -> np.ndarray:
    """Bytes by kind: lower case, upper case, digit, non-ASCII lead and follow-up, space, line end, each other sign its own."""
    kinds = np.arange(256, dtype=np.int64)
    for first, last, kind in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
        kinds[ord(first) : ord(last) + 1] = ord(kind)
    kinds[128:192] = 128
    kinds[192:] = 192
    return kinds


CLASSES = _classes()


@dataclass(frozen=True)
class StyleModel:
    """Weights of the character-class n-grams, and the intercept."""

    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> np.ndarray:
    """Character-class n-gram profile of each text, as square roots of shares."""
    counts = gram_counts(texts, CLASSES, ORDER, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def profiles(texts: pa.Array) -> pa.Array:
    """The features of each text as bytes of ``PROFILE`` items, without the zeros."""
    rows = features(texts)
    row, bucket = np.nonzero(rows)
    items = np.empty(len(row), PROFILE)
    items["bucket"], items["share"] = bucket, rows[row, bucket]
    ends = (np.searchsorted(row, np.arange(len(texts) + 1)) * PROFILE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(items.tobytes())])


def _scored(batches: Iterable[pa.RecordBatch], weights: np.ndarray) -> Iterator[tuple]:
    """``(row, items, trusted, z)`` for runs of stored profiles: the row of each item, and the linear score of each row."""
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            stored = part.column("profile").cast(pa.large_binary())
            ends = np.frombuffer(stored.buffers()[1], np.int64)[stored.offset : stored.offset + len(stored) + 1]
            items = np.frombuffer(stored.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(PROFILE)
            row = np.repeat(np.arange(len(stored)), np.diff(ends) // PROFILE.itemsize)
            z = np.bincount(row, weights[items["bucket"]] * items["share"], len(stored)) + weights[-1]
            yield row, items, part.column("trusted").to_numpy(zero_copy_only=False), z


def risk_sums(table: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all stored profiles, of which a task hands on one number for each bucket.

    The first result has a row each for the pull of all texts, the pull of the trusted ones and the trusted
    features themselves, by bucket and with the intercept last. The second has the loss of all texts as
    negatives, that of the trusted ones, and the number of texts.
    """

    def run(batches):
        sums, losses = np.zeros((3, BUCKETS + 1)), np.zeros(3)
        for row, items, trusted, z in _scored(batches, weights):
            bucket, share, pull = items["bucket"], items["share"].astype(float), _logistic(z)
            own = trusted[row]
            for at, (b, x) in enumerate(((bucket, share * pull[row]), (bucket[own], (share * pull[row])[own]), (bucket[own], share[own]))):
                sums[at, :-1] += np.bincount(b, x, BUCKETS)
            sums[:, -1] += pull.sum(), pull[trusted].sum(), trusted.sum()
            loss = np.logaddexp(0, z)
            losses += loss.sum(), loss[trusted].sum(), len(z)
        columns = np.hstack([sums, losses[:, None]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.arange(BUCKETS + 2), *columns)], names=["bucket", "every", "trusted", "features"]
        )

    parts = table.mapInArrow(run, "bucket long, every double, trusted double, features double")
    total = np.zeros((3, BUCKETS + 2))
    for bucket, *values in parts.groupBy("bucket").agg(F.sum("every"), F.sum("trusted"), F.sum("features")).collect():
        total[:, bucket] = values
    return total[:, :-1], total[:, -1]


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def non_negative_risk(table: DataFrame, prior: float) -> Callable:
    """The non-negative unbiased risk of positive-unlabelled learning, with its gradient, over all stored profiles.

    The risk of the unseen negatives is the risk of all texts as negatives less the positives' share of it. Where
    that estimate falls below zero it counts as zero, so that no single text is learned by heart as a negative.
    """

    def risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        (every, trusted, features_), (loss, trusted_loss, n) = risk_sums(table, weights)
        known = features_[-1]
        as_positive = prior * (trusted_loss - weights @ features_) / known
        as_negative = loss / n - prior * trusted_loss / known
        slope = prior * (trusted - features_) / known
        if as_negative > 0:
            slope = slope + every / n - prior * trusted / known
        return as_positive + max(as_negative, 0.0), slope

    return risk


def trusted_or_not(table: DataFrame) -> Callable:
    """The logistic loss, with its gradient, of telling trusted texts from all texts, both groups weighing the same."""

    def risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        (every, trusted, features_), (loss, trusted_loss, n) = risk_sums(table, weights)
        known = features_[-1]
        return loss / n + (trusted_loss - weights @ features_) / known, every / n + (trusted - features_) / known

    return risk


def minimise(risk: Callable, rounds: int, decay: float = DECAY, memory: int = 10) -> np.ndarray:
    """Weights that minimise ``risk`` by limited-memory quasi-Newton steps; each of at most ``rounds`` is one pass."""

    def at(w):
        value, slope = risk(w)
        return value + decay / 2 * w @ w, slope + decay * w

    w = np.zeros(BUCKETS + 1)
    value, slope = at(w)
    steps, size = [], 1.0
    for _ in range(rounds - 1):
        way, shares = -slope, []
        for step, change in reversed(steps):
            shares.append(step @ way / (step @ change))
            way = way - shares[-1] * change
        if steps:
            way = way * (steps[-1][0] @ steps[-1][1]) / (steps[-1][1] @ steps[-1][1])
        for (step, change), share in zip(steps, reversed(shares)):
            way = way + step * (share - change @ way / (step @ change))
        new_value, new_slope = at(w + size * way)
        if new_value > value:
            steps, size = [], size / 2 if not steps else 1.0
            continue
        step, change, gain = size * way, new_slope - slope, value - new_value
        if step @ change > 1e-12:
            steps = [*steps[-memory:], (step, change)]
        w, value, slope, size = w + step, new_value, new_slope, 1.0
        if gain < 1e-5 * value:
            break
    return w


def class_prior(table: DataFrame, weights: np.ndarray) -> float:
    """Share of positives among all texts, estimated without any negative.

    Where a threshold leaves positives only, the share of all texts above it divided by the share of trusted
    texts above it is the prior. The threshold taken has the smallest such ratio once both shares' sampling
    errors are added. Without texts of both kinds the prior is one half.
    """

    def run(batches):
        for _, _, trusted, z in _scored(batches, weights):
            level = (_logistic(-z) * (LEVELS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(trusted.astype(np.int64))], names=["level", "trusted"])

    found = table.mapInArrow(run, "level long, trusted long").groupBy("level").agg(F.count("*"), F.sum("trusted")).collect()
    counts = np.zeros((2, LEVELS))
    for level, n, trusted in found:
        counts[:, level] = n, trusted
    n, known = counts.sum(axis=1)
    if not n or not known:
        return 0.5
    above, known_above = counts.cumsum(axis=1) / np.array([[n], [known]])
    error = np.sqrt(np.log(40) / 2 / n) + np.sqrt(np.log(40) / 2 / known)
    seen = known_above > 0
    ratio = above[seen] / known_above[seen]
    return float(np.clip(ratio[np.argmin(ratio + error / known_above[seen])], 0.01, 0.99))


def fit(documents: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED, rounds: int = 30) -> StyleModel:
    """Learn from all ``documents`` as unlabelled text and from those that ``labels`` marks as good.

    Each document's profile is written once; every round then sums over all profiles. Labels of other
    documents are not used. Null and empty texts take no part. With no good documents every score is 0.5.
    """
    good = labels.filter(F.col("quality") == 1).select("doc_id").distinct()
    good = bounded_sample(good, "doc_id", max_trusted).withColumn("trusted", F.lit(True))
    texts = documents.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
    half = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2)).alias("half")
    texts = texts.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"), half)
    stored = with_text_columns(texts, "text", "profile binary", lambda t: [profiles(t)], drop_text=True, slice_rows=256)
    table = cut_lineage(stored.filter(F.length("profile") > 0))
    if not table.filter("trusted").head(1):
        return StyleModel(np.zeros(BUCKETS), 0.0)
    first, second = table.filter("half = 0"), table.filter("half = 1")
    prior = 0.5
    if first.filter("trusted").head(1):
        prior = class_prior(second, minimise(trusted_or_not(first), rounds // 3 + 2))
    weights = minimise(non_negative_risk(table, prior), rounds)
    return StyleModel(weights[:-1], float(weights[-1]))


def with_quality(docs: DataFrame, model: StyleModel, drop_text: bool = False, into: str = "score") -> DataFrame:
    """``docs`` with a score in column ``into`` (0 to 1, higher: likelier good); null and empty texts score 0."""

    def score(texts: pa.Array) -> list:
        rows = features(texts)
        total = rows @ model.weights + model.intercept
        return [np.where(rows.any(axis=1), _logistic(total), 0.0)]

    return with_text_columns(docs, "text", f"`{into}` double", score, drop_text, slice_rows=256)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels of three quarters of the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents.filter(~held_out), labels.filter(~held_out))
    scored = with_quality(documents.select("doc_id", "text"), model, drop_text=True)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted")
    )
