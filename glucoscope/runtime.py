"""Where jobs put intermediate and output tables.

Jobs cut long lineages (iterative clustering, merges) by writing intermediate
tables, and publish their results as versioned tables. Both live under the shared folder
that the cluster names in ``spark.checkpoint.dir``. A job only sets that
folder itself when it is unset and Spark runs in local mode, as in tests; on a
cluster it refuses to fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "glucoscope.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local runs only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="glucoscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder of published tables: ``glucoscope.output.dir`` or a checkpoint subfolder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/glucoscope-tables"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet; other failures are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cut_lineage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result has a short plan, and its files survive the loss of any
    executor. Writing a table costs one pass over the input, where an eager
    RDD checkpoint computes its last stage twice (once to count, once to
    save); reading it back is columnar, so later steps prune columns and
    push filters, and adaptive execution sees the real size. The schema is
    passed on read so an empty result stays readable. The folder is new for
    every call and is left in place, like checkpoint files.

    ``partition_by`` names the last columns of ``df``: a later filter on them reads only the matching files.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
