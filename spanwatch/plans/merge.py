"""Idempotent upsert of a telemetry batch into the clean table by record id.

The clean table is stored partitioned by a hash bucket of ``record_id``.  A
merge first compares ids and content hashes of the batch and the table.  Only
buckets to which the batch brings a new or changed row are read whole and
replaced, with a dynamic partition overwrite, so merging the same batch again
writes nothing to the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.sources.sinks import write_partitions, write_table
from spanwatch.workspace import output_path

BUCKET = "record_bucket"


def bucket_of(buckets: int):
    return F.pmod(F.xxhash64(F.col("record_id")), F.lit(buckets)).cast("int")


def create_table(df: DataFrame, path: str, buckets: int = 64) -> None:
    """Write ``df`` as a new bucketed clean table at ``path``."""
    df.withColumn(BUCKET, bucket_of(buckets)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(path)


def staged(spark: SparkSession, batch: DataFrame, buckets: int = 64, staging: str | None = None) -> DataFrame:
    """Store ``batch``, one row per record id, ready to be merged any number of times."""
    path = f"{staging or output_path(spark, f'merge_staging/{uuid.uuid4().hex}')}/batch"
    return write_table(batch.dropDuplicates(["record_id"]).withColumn(BUCKET, bucket_of(buckets)), path)


def _content(columns: list[str]) -> Column:
    """128 bits of hash over all values; hashing skips nulls, so their places are hashed too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns), F.xxhash64(F.lit(1), nulls, *columns))


def merge(spark: SparkSession, path: str, batch: DataFrame, buckets: int = 64, staging: str | None = None) -> DataFrame:
    """Upsert ``batch``, which is stored first unless ``staged`` did so, into the table at ``path`` by record id and return the table."""
    b = batch if BUCKET in batch.columns else staged(spark, batch, buckets, staging)
    target = spark.read.parquet(path)
    columns = [c for c in target.columns if c != BUCKET]
    old = target.select("record_id", _content(columns).alias("_old"))
    compared = b.select("record_id", BUCKET, _content(columns).alias("_new")).join(old, "record_id", "left")
    known = F.col("_old").isNotNull()
    # Stored, so that Spark knows how few ids there are and need not move the whole table to leave them out.
    found = write_table(
        compared.select("record_id", BUCKET, known.alias("known"), (~known | (F.col("_old") != F.col("_new"))).alias("changes")).filter("known or changes"),
        output_path(spark, f"merge_staging/{uuid.uuid4().hex}/found"),
    )
    touched = [r[0] for r in found.filter("changes").select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
    if not touched:
        return target
    inside = F.col(BUCKET).isin(touched)
    kept = target.filter(inside).join(found.filter("known").select("record_id"), "record_id", "left_anti")
    write_partitions(kept.unionByName(b.filter(inside)), path, [BUCKET])
    return spark.read.parquet(path)
