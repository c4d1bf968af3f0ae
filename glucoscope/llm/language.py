"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.sampling import bounded_sample, fit_in_task
from glucoscope.llm.text import LOWER_ASCII, NOT_ALPHANUMERIC, gram_counts, with_text_columns

BUCKETS = 2048
ORDER = 3
MAX_ROWS = 8_000
UNDETERMINED = "und"
LETTERS = np.where(NOT_ALPHANUMERIC | np.isin(np.arange(256), np.arange(48, 58)), 0, LOWER_ASCII).astype(np.int64)


@dataclass(frozen=True)
class CodeModel:
    """Languages, their codewords (+1 and -1, one row each), and the weights of each bit's classifier (last: intercept)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def codewords(classes: int) -> np.ndarray:
    """A codeword of +1 and -1 for each class.

    Up to seven classes get the exhaustive code: every way to part them in two. More get random balanced
    parts, 15 for each doubling of the classes, the best spread of 50 draws.
    """
    if classes <= 7:
        parts = np.arange(1 << max(classes - 1, 0), (1 << classes) - 1)
        return np.where(parts[None, :] >> np.arange(classes)[:, None] & 1, 1.0, -1.0) if classes > 1 else np.ones((classes, 1))
    rng, best, spread = np.random.default_rng(0), None, -1
    for _ in range(50):
        code = np.where(rng.random((classes, 15 * int(np.ceil(np.log2(classes))))).argsort(0) % 2, 1.0, -1.0)
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(classes) * code.shape[1]
        if apart.min() > spread:
            best, spread = code, apart.min()
    return best


def features(texts: pa.Array) -> np.ndarray:
    """Letter n-gram profile of each text, as square roots of shares; a column of ones comes last."""
    counts = gram_counts(texts, LETTERS, ORDER, BUCKETS)
    shares = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return np.hstack([shares, np.ones((len(shares), 1))]).astype(np.float32)


def fit_bits(rows: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights of one logistic classifier for each column of ``targets`` (+1 or -1), by full-batch Adam."""
    w, first, second = (np.zeros((rows.shape[1], targets.shape[1]), np.float32) for _ in range(3))
    targets = targets.astype(np.float32)
    for step in range(1, steps + 1):
        pull = -targets / (1 + np.exp(np.clip(targets * (rows @ w), -30, 30)))
        gradient = rows.T @ pull / len(rows) + decay * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def decode(margins: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword by logistic loss: (class, score, whether the runner-up is nearly as near).

    The score is the winner's share when losses are turned into likelihoods; below two thirds is ambiguous.
    """
    losses = np.stack([np.logaddexp(0, -margins * word).mean(1) for word in code], 1)
    likelihoods = np.exp(-(losses - losses.min(1, keepdims=True)) * np.sqrt(code.shape[1]) * 2)
    shares = likelihoods / likelihoods.sum(1, keepdims=True)
    best = losses.argmin(1)
    score = shares[np.arange(len(best)), best]
    return best, score, score < 2 / 3


def fit(documents: DataFrame, max_rows: int = MAX_ROWS) -> CodeModel:
    """Train in one task on at most about ``max_rows`` documents with a language and a letter; texts are read whole."""
    rows = documents.filter(F.col("lang").isNotNull())
    languages = sorted(row[0] for row in rows.select("lang").distinct().collect())
    if not languages:
        return CodeModel([], np.zeros((0, 1)), np.zeros((BUCKETS + 1, 1)))
    code = codewords(len(languages))
    chosen = bounded_sample(rows.select("doc_id"), "doc_id", max_rows).distinct()
    sample = rows.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")

    def train(sample: pa.Table) -> pa.Table:
        rows = np.concatenate([features(b.column("text")) for b in sample.to_batches(max_chunksize=256)])
        weights = fit_bits(rows, code[np.searchsorted(languages, sample["lang"].to_numpy(zero_copy_only=False).astype(str))])
        return pa.table({"feature": np.arange(len(weights)), "bits": pa.array(list(weights.astype(float)), pa.list_(pa.float64()))})

    fitted = sorted(fit_in_task(sample, train, "feature long, bits array<double>"))
    return CodeModel(languages, code, np.array([row.bits for row in fitted]))


def with_language(docs: DataFrame, model: CodeModel, drop_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0.
    """

    def predict(texts: pa.Array) -> list:
        best, score, ambiguous = decode(features(texts) @ model.weights, model.codewords)
        return [pa.array(np.array(model.languages, object)[best], pa.string()), score, ambiguous]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        lettered = F.lit(False)
        predict = lambda texts: [pa.nulls(len(texts), pa.string()), np.zeros(len(texts)), np.zeros(len(texts), bool)]
    found = with_text_columns(
        docs.withColumn("_lettered", lettered), "text", "lang_pred string, score double, ambiguous boolean", predict, drop_text,
        slice_rows=256,
    )
    return found.withColumns({
        "lang_pred": F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_lettered"), F.col("score")).otherwise(0.0),
        "ambiguous": F.col("_lettered") & F.col("ambiguous"),
    }).drop("_lettered")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the documents of two thirds of the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(documents.filter(~held_out))
    found = with_language(documents.select("doc_id", "text"), model, drop_text=True)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
