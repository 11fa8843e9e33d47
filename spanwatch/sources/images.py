"""Radar frames from a folder of image files, through Spark's image data source.

Files are expected as ``<root>/<bridge_id>/<file_name>``.  Spark decodes them
on the executors (PNG, JPEG, BMP, GIF, TIFF where the JVM supports it) into
8-bit bytes, row by row, channels interleaved in B, G, R(, A) order.  The
result has the layout of the ``radar_frames`` table, so every raster job runs
on it unchanged.  Grey values use the mean of the first three channels, which
does not depend on their order.  Files that do not decode get null pixels, so
validation reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: bridge_id, file_name, height, width, n_channels, pixels."""
    images = spark.read.format("image").option("recursiveFileLookup", "true").load(root)
    origin = F.col("image.origin")
    ok = F.col("image.height") > 0
    return images.select(
        F.regexp_extract(origin, r"/([^/]+)/[^/]+$", 1).alias("bridge_id"),
        F.regexp_extract(origin, r"([^/]+)$", 1).alias("file_name"),
        F.when(ok, F.col("image.height")).alias("height"),
        F.when(ok, F.col("image.width")).alias("width"),
        F.when(ok, F.col("image.nChannels")).alias("n_channels"),
        F.when(ok, F.col("image.data")).alias("pixels"),
    )
