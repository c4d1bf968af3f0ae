"""Documents that resemble a target text collection, drawn by importance resampling."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.text import NOT_ALPHANUMERIC, slices, text_bytes, with_text_columns, word_blocks
from glucoscope.operators.sequence import global_index
from glucoscope.runtime import cut_lineage

BUCKETS = 10_000
ORDER = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Longer features than this are summed one at a time.
LONG_BYTES = 64
SPACE = 0x20
#: Once so few keys are left, they are sorted.
FEW = 4096


def _remainders() -> np.ndarray:
    """The CRC-32 remainder of each byte, for the reflected polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


REMAINDERS = _remainders()


def checksums(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, taking the next byte of all spans at once."""
    sizes = end - begin
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = begin[order], sizes[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-lengths, -LONG_BYTES))
    for i in range(LONG_BYTES if len(order) else 0):
        going = int(np.searchsorted(-lengths, -i))
        if going <= long:
            break
        part = sums[long:going]
        sums[long:going] = REMAINDERS[(part ^ data[starts[long:going] + i]) & 0xFF] ^ (part >> np.uint32(8))
    sums ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        sums[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]].tobytes())
    out = np.empty_like(sums)
    out[order] = sums
    return out


def joined_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case words of all texts with one space after each, and the start, end and row of each word."""
    data, offsets = text_bytes(texts)
    parts, sizes, rows = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, block, begin, end in word_blocks(data, offsets, NOT_ALPHANUMERIC):
        length = end - begin
        first = length.cumsum() - length
        joined = np.full(int(length.sum()) + len(begin), SPACE, np.uint8)
        inside = np.arange(int(length.sum())) + np.repeat(begin - first, length)
        joined[np.arange(len(inside)) + np.repeat(np.arange(len(begin)), length)] = block[inside]
        parts.append(joined)
        sizes.append(length)
        rows.append(np.searchsorted(offsets, begin + low, "right") - 1)
    length = np.concatenate(sizes)
    end = (length + 1).cumsum() - 1
    return np.concatenate(parts), end - length, end, np.concatenate(rows)


def features(texts: pa.Array, order: int = ORDER, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every run of 1 to ``order`` words of a text, joined by one space."""
    data, begin, end, rows = joined_words(texts)
    owners, found = [], []
    for size in range(1, order + 1):
        first = np.arange(len(begin) - size + 1)
        first = first[rows[first] == rows[first + size - 1]]
        owners.append(rows[first])
        found.append(checksums(data, begin[first], end[first + size - 1]) % np.uint32(buckets))
    return np.concatenate(owners), np.concatenate(found).astype(np.int64)


def bucket_counts(docs: DataFrame, order: int = ORDER, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", 1 << 22, 1 << 13):
                total += np.bincount(features(part.column("text"), order, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratio = lambda s, t: ((t + 1) * (all_source + buckets)) / ((s + 1) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, of_bucket: np.ndarray, order: int = ORDER) -> DataFrame:
    """``docs`` with ``n_features`` and ``weight``, the sum of the gains of all features, in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(of_bucket)

    def weigh(texts: pa.Array) -> list:
        gain = shared.value
        rows, found = features(texts, order, len(gain))
        # Sums of whole numbers below 2**53 are exact in doubles.
        weight = np.bincount(rows, gain[found], len(texts)).astype(np.int64)
        return [np.bincount(rows, minlength=len(texts)), weight]

    return with_text_columns(docs, "text", "n_features long, weight long", weigh, drop_text=True, slice_rows=1 << 13)


def noise(name: Column, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel draw that depends on ``seed`` and ``name`` alone."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000) * F.ln(-F.ln((draw + F.lit(0.5)) / F.lit(4294967296.0)))).cast("long")


def cutoff_key(keys: DataFrame, wanted: int) -> tuple | None:
    """The ``wanted``-th smallest row of a table of distinct whole-number keys, compared column by column.

    Each round every partition names the median of the keys that it has left. The median of these medians,
    each weighted by its partition's keys, has at least a quarter of all keys on either side, so counting
    the keys up to it discards that many. One median per partition reaches the driver; the last few
    thousand keys are sorted. None if there are fewer keys, or none is wanted.
    """
    names = keys.columns
    whole, literal = F.struct(*names), lambda key: F.struct(*(F.lit(int(x)).cast("long").alias(n) for x, n in zip(key, names)))

    def medians(batches):
        table = np.concatenate([np.zeros((len(names), 0), np.int64)] + [
            np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
        ], axis=1)
        if table.shape[1]:
            middle = np.lexsort(table[::-1])[(table.shape[1] - 1) // 2]
            values = [*table[:, middle].tolist(), table.shape[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in values], names=[*names, "keys"])

    left, above, below = keys, None, None
    while wanted > 0:
        fields = ", ".join(f"{name} long" for name in (*names, "keys"))
        found = sorted(tuple(row) for row in left.mapInArrow(medians, fields).collect())
        remaining = sum(row[-1] for row in found)
        if remaining < wanted:
            return None
        if remaining <= FEW:
            return sorted(tuple(row) for row in left.collect())[wanted - 1]
        passed = 0
        for *pivot, n in found:
            passed += n
            if 2 * passed >= remaining:
                break
        first = left.filter(whole <= literal(pivot)).count()
        if first >= wanted:
            below = pivot
        else:
            above, wanted = pivot, wanted - first
        left = keys
        if above is not None:
            left = left.filter(whole > literal(above))
        if below is not None:
            left = left.filter(whole <= literal(below))
    return None


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, order: int = ORDER,
    buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of all ``docs``, of which the best ``percent`` are drawn.

    Texts are bags of hashed runs of 1 to ``order`` words. A document's weight is the log ratio of its
    probability among the ``target`` texts to that among all ``docs``; with Gumbel noise added, the highest
    scores are a draw without replacement in proportion to these probabilities. Only documents with at
    least ``least_words`` words can be drawn, and only they count for ``percent``. Drawn ones have a rank
    from 1, equal scores by ascending doc_id, then in any order. A null text has no words; a document
    without an id has no score and cannot be drawn.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighted = with_weights(docs, gains(bucket_counts(docs, order, buckets), bucket_counts(target, order, buckets)), order)
    # A text of w words has w + (w - 1) + ... features, one term for each length of run.
    least_features = sum(max(least_words - i, 0) for i in range(order))
    scored = cut_lineage(weighted.withColumns({
        "score": F.col("weight") + noise(F.col("doc_id"), seed), "row": F.monotonically_increasing_id(),
    }))
    able = F.col("score").isNotNull() & (F.col("n_features") >= max(least_features, 0))
    place = {"place": -F.col("score")}
    keys = scored.filter(able).withColumns(place).select("place", "doc_id", "row")
    last = cutoff_key(keys, percent * keys.count() // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    upto = F.struct(*(F.lit(x).cast("long").alias(name) for x, name in zip(last, keys.columns)))
    drawn = able & (F.struct((-F.col("score")).alias("place"), "doc_id", "row") <= upto)
    winners = global_index(scored.filter(drawn).withColumns(place), ["place", "doc_id", "row"], "rank")
    rest = scored.filter(~F.coalesce(drawn, F.lit(False)))
    return winners.select(*columns, F.col("rank") + 1).toDF(*columns, "rank").union(
        rest.select(*columns, F.lit(None).cast("long"))
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts, and the tenth of them drawn by it."""
    return resample(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
