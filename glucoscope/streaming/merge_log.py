"""A keyed table kept as committed batches of mergeable partial rows.

Incremental jobs cannot rewrite a large clean table for every arriving export,
and no transactional table format (with MERGE INTO) is assumed on the cluster.
Instead each applied batch writes its partial rows (per-key aggregates whose
merge is associative and commutative) to a new folder, then commits by
appending one log row per unit it applied (an upload, a stream batch). Readers
take the committed folders only and merge the partials on read, so:

* a batch whose job dies before the commit is simply not part of the table and
  is applied again on restart (its orphan folder is never read);
* a batch committed twice (a stream batch replayed after a failure) is read
  once, because the log is deduplicated by batch key;
* any grouping or order of batches gives the same merged rows.

Nothing is ever deleted or overwritten. Compaction, which a maintenance job
would run by merging all committed batches into one new batch, keeps the
number of folders small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoscope.runtime import read_if_written

LOG_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("unit", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


class MergeLog:
    """Committed batches of one keyed table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """One row per committed (batch, unit); empty before the first commit."""
        return read_if_written(self.spark, self.log_path, LOG_SCHEMA)

    def applied_units(self) -> DataFrame:
        """Units (e.g. upload ids) already applied, as a one-column DataFrame ``unit``."""
        return self.commits().filter(F.col("unit").isNotNull()).select("unit").distinct()

    def batch_paths(self) -> list[str]:
        """Folder of each committed batch, one per batch key.

        One row per committed batch reaches the driver; the number of batches
        is kept small by grouping arrivals and by compaction.
        """
        rows = self.commits().groupBy("batch").agg(F.min("path").alias("path")).orderBy("batch").collect()
        return [r["path"] for r in rows]

    def append(self, batch: str, partials: DataFrame, units: DataFrame | None = None,
               extra: dict[str, DataFrame] | None = None) -> str:
        """Write ``partials`` (and ``extra`` side tables) to a new folder, then commit it."""
        path = f"{self.root}/batches/{batch}-{uuid.uuid4().hex[:12]}"
        partials.write.mode("errorifexists").parquet(f"{path}/rows")
        for name, df in (extra or {}).items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        entry = (
            units.select(F.col("unit").cast("long"))
            if units is not None
            else self.spark.range(1).select(F.lit(None).cast("long").alias("unit"))
        )
        entry = entry.select(
            F.lit(batch).alias("batch"), F.lit(path).alias("path"), "unit",
            F.current_timestamp().alias("committed_at"),
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return path

    def read(self, schema: T.StructType, part: str = "rows") -> DataFrame:
        """All committed partial rows (or side table ``part``) of the table."""
        paths = [f"{p}/{part}" for p in self.batch_paths()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
