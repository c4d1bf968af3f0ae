"""Benchmark items inside documents, by size-partitioned MinHash containment search; all in Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from glucoscope.runtime import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(word_list: str, make) -> Column:
    """``make`` applied to each run of five words of an array column; empty for fewer words."""
    starts = F.sequence(F.lit(0), F.size(word_list) - SHINGLE_WORDS)
    each = F.transform(starts, lambda i: make(*(F.col(word_list)[i + j] for j in range(SHINGLE_WORDS))))
    return F.when(F.size(word_list) >= SHINGLE_WORDS, each).otherwise(F.array())


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` where at least that share of an item's five-word shingles occurs in a document.

    Items are partitioned by size, in powers of two. An item's sketch is its smallest shingle hashes, as
    many as its partition may miss and one more, so a document that contains the item holds at least one
    of them, however long it is. Documents that hold one are then compared by their written shingles.
    Items or documents that are null or shorter than five words take no part; repeated rows count once.
    """
    distinct = items.select("item_id", words(F.col("text")).alias("_words")).select(
        "item_id", F.array_distinct(shingles("_words", lambda *w: F.concat_ws(" ", *w))).alias("item_shingles")
    ).filter(F.size("item_shingles") > 0).distinct()
    distinct = cut_lineage(distinct.withColumn("partition", F.ceil(F.log2(F.size("item_shingles")))))
    hashed = distinct.select("item_id", "partition", F.explode("item_shingles").alias("shingle")).select(
        "item_id", F.xxhash64(F.split("shingle", " ")).alias("hash"),
        (F.floor(F.lit(1 - containment) * F.pow(F.lit(2.0), "partition") + 1e-9) + 1).alias("kept"),
    )
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("hash"))
    sketches = cut_lineage(hashed.withColumn("place", place).filter("place <= kept").select("item_id", "hash").distinct())
    highest = sketches.agg(F.max("hash")).first()[0]
    if highest is None:
        highest = -(1 << 63)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("_words")).select(
        "doc_id", F.explode(shingles("_words", lambda *w: F.xxhash64(F.array(*w)))).alias("hash")
    )
    candidates = cut_lineage(
        found.filter(F.col("hash") <= F.lit(highest)).join(sketches, "hash").select("doc_id", "item_id").distinct()
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        candidates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    written = texts.select("doc_id", words(F.col("text")).alias("_words")).select(
        "doc_id", shingles("_words", lambda *w: F.concat_ws(" ", *w)).alias("doc_shingles")
    )
    share = F.size(F.array_intersect("item_shingles", "doc_shingles")) / F.size("item_shingles")
    return (
        candidates.join(written, "doc_id").join(distinct.select("item_id", "item_shingles"), "item_id")
        .select("doc_id", "item_id", share.alias("containment")).filter(F.col("containment") >= containment).distinct()
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contained_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
