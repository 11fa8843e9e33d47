"""Where jobs put the tables they write.

Outputs go below the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system on a cluster), in a sub-folder per Spark application, so a
run never touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_KEY = "spanwatch.run.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession) -> str:
    """A folder private to this Spark application, below the checkpoint root."""
    current = spark.conf.get(_RUN_KEY, None)
    if current:
        return current
    root = checkpoint_root(spark)
    app = spark.sparkContext.applicationId
    path = f"{root}/spanwatch/{app}-{uuid.uuid4().hex[:8]}"
    spark.conf.set(_RUN_KEY, path)
    return path


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Path of the table ``name``: below ``out_dir`` if given, else below the run folder."""
    base = out_dir.rstrip("/") if out_dir else run_dir(spark)
    return f"{base}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used between stages whose plans would otherwise nest; the stored copy
    survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
