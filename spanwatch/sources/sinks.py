"""Writing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` at ``path`` (Parquet, or header CSV), replacing the previous table, and read it back.

    Partitions of the previous table that ``df`` lacks go too.  Reading back cuts
    the lineage, so later stages start from the stored table.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)
    writer.parquet(path)
    return read_partitioned(df.sparkSession, path, df.schema, partition_by or [])


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Read a stored table with its own types and column order.

    Without them a text key such as ``007`` would come back as the number 7.  The
    folder layout can't tell an empty text key from a missing one; both read as empty.
    """
    texts = {f.name for f in schema if f.name in partition_by and isinstance(f.dataType, StringType)}
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in texts else F.col(f"`{c}`") for c in schema.names])


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
