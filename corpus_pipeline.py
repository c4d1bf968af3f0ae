"""A training corpus from raw documents: keep good, harmless, distinct and uncontaminated texts, then encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm import bpe, contamination, near_duplicates, quality, toxicity
from glucoscope.llm.text import free_name
from glucoscope.runtime import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = free_name(docs.columns, "_quality")
    return quality.with_quality(docs, model, into=score).filter(F.col(score) >= quality.KEEP_AT).select(docs.columns)


def keep_harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not mark."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = free_name(docs.columns, "_toxicity")
    return toxicity.with_toxicity(docs, model, into=score).filter(F.col(score) < toxicity.TOXIC_AT).select(docs.columns)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as a written table, each row with a key of its own in the column named: ids may be missing or repeated."""
    row = free_name(docs.columns, "_row")
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id())), row


def without(keyed: DataFrame, row: str, rows: DataFrame) -> DataFrame:
    """``keyed`` less the listed rows; up to two million keys (16 MB) travel to the texts, more are joined by a shuffle."""
    listed = cut_lineage(rows.toDF(row).distinct())
    if listed.count() <= near_duplicates.BROADCAST_IDS:
        listed = F.broadcast(listed)
    return keyed.join(listed, row, "left_anti")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; a missing id comes last."""
    keyed, row = with_row_keys(docs)
    ids = keyed.select(F.col(row).alias("row"), "doc_id")
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col(row).alias("doc_id"), "text"))
    members = cut_lineage(classes.withColumnRenamed("doc_id", "row").join(ids, "row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = members.groupBy("class_id").agg(first.alias("first")).select("first.row")
    return without(keyed, row, members.join(kept, "row", "left_anti").select("row")).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed, row = with_row_keys(docs)
    texts = keyed.select(F.col(row).alias("doc_id"), "text")
    found = contamination.contained_items(texts, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(keyed, row, found.select("doc_id")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each remaining text, in place of the text."""
    encoded = bpe.with_tokens(docs, bpe.read_definition())
    return encoded.drop("text").withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as a table and read by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
