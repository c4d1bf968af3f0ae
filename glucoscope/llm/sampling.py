"""Bounded samples of labelled rows, and fitting in one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """All rows if there are at most ``limit``, else about ``limit`` of them, chosen by a hash of ``key``."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of a bounded sample of the labelled documents; null labels are left out.

    The sampled labels are at most about ``limit`` small rows, so they are broadcast and no text is shuffled.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = bounded_sample(known, "doc_id", limit)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], pa.Table], schema: str) -> list:
    """Fit a model of bounded size on a bounded sample in one task and fetch its rows."""

    def run(batches):
        table = pa.Table.from_batches(list(batches), schema=arrow_schema)
        yield from fit(table.sort_by(sample_key)).to_batches()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema, sample_key = to_arrow_schema(sample.schema), sample.columns[0]
    return sample.repartition(1).mapInArrow(run, schema).collect()
