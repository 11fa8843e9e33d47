"""Radar frame change detection on packed pixel arrays.

Each frame stays one row: its bytes are unpacked once into an array of grey
values (a vectorised pandas UDF over Arrow batches), and every later step —
min-max normalisation, change from the bridge's baseline frame, the 0.97
quantile of positive change, the mask and the per-pixel products — is a Spark
array expression on that row.  The only shuffle is the join of each frame to
its bridge's baseline; pixels are exploded into rows only for outputs that
ask for one row per pixel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanwatch import config
from spanwatch.functions.columns import frame_date, is_image_file
from spanwatch.sources.sinks import write_table
from spanwatch.sources.tables import read_table
from spanwatch.workspace import materialize, output_path

KEY = "bridge_id"


def with_scalar(arr: str | Column, scalar: Column, fn) -> Column:
    """Apply ``fn(element, scalar)`` to every element of ``arr``.

    The per-frame scalar travels as a repeated array, so the optimizer cannot
    inline its computation into the per-element lambda.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.zip_with(a, F.array_repeat(scalar, F.size(a)), fn)


def grey_batch(pixels: pd.Series, channels: pd.Series) -> pd.Series:
    """Grey values of a batch of frames: mean of the first three channel bytes (or the only one) / 255."""
    out = []
    for buf, c in zip(pixels, channels):
        if buf is None or c is None or pd.isna(c) or int(c) < 1 or len(buf) % int(c):
            out.append(None)
            continue
        c = int(c)
        a = np.frombuffer(buf, dtype=np.uint8).reshape(-1, c)
        k = min(3, c)
        out.append(a[:, :k].astype(np.float64).sum(axis=1) / float(k) / 255.0)
    return pd.Series(out)


#: Frames whose grey values a task holds at a time.
FRAMES_AT_ONCE = 64


def grey_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Grey values a few frames at a time: they take eight times the room of the bytes, and more while they are handed over."""
    for pixels, channels in batches:
        for at in range(0, len(pixels), FRAMES_AT_ONCE):
            yield grey_batch(pixels.iloc[at : at + FRAMES_AT_ONCE], channels.iloc[at : at + FRAMES_AT_ONCE])


def with_grey(df: DataFrame, pixels: str = "pixels", channels: str = "n_channels", out: str = "grey") -> DataFrame:
    """Add the array of grey values of each frame's packed 8-bit bytes, row by row.

    Unpacking bytes has no Spark expression, so a pandas UDF does it with NumPy
    on Arrow batches of frames; everything after it is Spark array functions.
    """
    udf = F.pandas_udf(grey_batches, T.ArrayType(T.DoubleType()))
    return df.withColumn(out, udf(F.col(pixels), F.col(channels)))


def frame_files(raw: DataFrame) -> DataFrame:
    """Radar files with image flag, acquisition date and byte-count check."""
    expected = F.col("height").cast("long") * F.col("width") * F.col("n_channels")
    has_pixels = (
        F.col("pixels").isNotNull() & F.col("height").isNotNull() & F.col("width").isNotNull() & F.col("n_channels").isNotNull()
    )
    return raw.select(
        KEY,
        "file_name",
        "height",
        "width",
        "n_channels",
        "pixels",
        is_image_file("file_name").alias("is_image"),
        frame_date("file_name").alias("frame_date"),
        has_pixels.alias("has_pixels"),
        (has_pixels & (F.octet_length("pixels") == expected)).alias("byte_ok"),
    )


def name_order() -> list[Column]:
    """Frames by file name."""
    return [F.col("file_name").asc()]


def time_order() -> list[Column]:
    """Frames by acquisition date (undated last), then file name."""
    return [F.col("frame_date").asc_nulls_last(), F.col("file_name").asc()]


def with_baseline(files: DataFrame, order: list[Column]) -> DataFrame:
    """Valid image files with their bridge's baseline size (the first valid file in ``order``)."""
    valid = files.filter(F.col("is_image") & F.col("byte_ok"))
    rank_key = _order_struct(order)
    base = valid.groupBy(KEY).agg(
        F.min_by(F.struct(F.col("file_name").alias("base_file"), F.col("height").alias("base_h"), F.col("width").alias("base_w")), rank_key).alias("_b")
    ).select(KEY, "_b.*")
    return valid.join(base, KEY)


def _order_struct(order: list[Column]) -> Column:
    """Sort key struct for ``min_by``: dates with nulls last, then the file name."""
    if len(order) == 2:
        return F.struct(F.col("frame_date").isNull(), F.col("frame_date"), F.col("file_name"))
    return F.struct(F.col("file_name"))


def used_frames(files: DataFrame, order: list[Column]) -> DataFrame:
    """Frames the change detection uses: valid images of the baseline's size, with grey and normalised arrays."""
    frames = with_baseline(files, order).filter(
        (F.col("height") == F.col("base_h")) & (F.col("width") == F.col("base_w"))
    )
    frames = with_grey(frames).drop("pixels")
    bounds = F.struct(F.array_min("grey").alias("lo"), F.array_max("grey").alias("hi"))
    norm = with_scalar("grey", bounds, lambda g, b: (g - b["lo"]) / (b["hi"] - b["lo"] + F.lit(config.MINMAX_EPS)))
    return frames.withColumn("norm", norm)


def change_frames(files: DataFrame, order: list[Column], quantile: float = config.MASK_QUANTILE) -> DataFrame:
    """Per used frame: normalised grey, change from the baseline, and the change mask (arrays)."""
    frames = used_frames(files, order)
    base = frames.filter(F.col("file_name") == F.col("base_file")).select(KEY, F.col("norm").alias("base_norm"))
    return add_change(frames.join(base, KEY), quantile)


def add_change(f: DataFrame, quantile: float = config.MASK_QUANTILE) -> DataFrame:
    """From ``norm`` and ``base_norm`` arrays: the change ``d`` and the 0/1 ``mask`` of strong change.

    A pixel is masked when its change is positive and at least the linear
    interpolation quantile of the frame's positive changes; comparing with the
    sorted value at index ``ceil(q*(m-1))`` gives the same mask without
    depending on the interpolated float.
    """
    d = F.zip_with("norm", "base_norm", lambda a, b: F.abs(a - b))
    f = f.withColumn("d", d)
    positive = F.array_sort(F.filter("d", lambda x: x > 0))
    m = F.size(positive)
    # 0-based index of the first value at or above the linear-interpolation quantile.
    idx = F.ceil(F.lit(quantile) * (m - 1)).cast("int")
    q = F.when(m > 0, F.element_at(positive, idx + 1))
    mask = with_scalar("d", q, lambda x, t: F.when((x > 0) & (x >= t), 1).otherwise(0))
    return f.withColumn("mask", mask)


def frame_listing(files: DataFrame) -> DataFrame:
    """Image files with their position in name order and in time order within the bridge.

    A bridge has one frame per acquisition, so its file list stays small and
    these windows are per-bridge sorts of a bounded list.
    """
    imgs = files.filter("is_image")
    by_name = Window.partitionBy(KEY).orderBy(*name_order())
    by_time = Window.partitionBy(KEY).orderBy(*time_order())
    return imgs.select(
        KEY,
        "file_name",
        "frame_date",
        (F.row_number().over(by_name) - 1).cast("int").alias("name_index"),
        (F.row_number().over(by_time) - 1).cast("int").alias("time_index"),
    )


def raster_file_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Query: each bridge's radar image files in name and time order with their dates."""
    return frame_listing(frame_files(read_table(spark, tables, "radar_frames")))


def frame_pixels(files: DataFrame) -> DataFrame:
    """One row per pixel of every valid image file with its grey value."""
    valid = files.filter(F.col("is_image") & F.col("byte_ok"))
    g = with_grey(valid).select(KEY, "file_name", "width", "grey")
    px = g.select(KEY, "file_name", "width", F.posexplode("grey").alias("i", "grey"))
    return px.select(
        KEY,
        "file_name",
        (F.col("i") / F.col("width")).cast("int").alias("row"),
        F.pmod(F.col("i"), F.col("width")).cast("int").alias("col"),
        "grey",
    )


def frame_grayscale(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the grey value of every pixel of every valid radar image."""
    return frame_pixels(frame_files(read_table(spark, tables, "radar_frames")))


def validation(files: DataFrame) -> DataFrame:
    """Every file change detection cannot use, with the first reason that applies."""
    ok = F.col("is_image") & F.col("byte_ok")
    base = files.filter(ok).groupBy(KEY).agg(
        F.min_by(F.struct(F.col("height").alias("bh"), F.col("width").alias("bw")), F.col("file_name")).alias("_b")
    ).select(KEY, "_b.*")
    f = files.join(base, KEY, "left")
    reason = (
        F.when(~F.col("is_image"), F.lit("not_image"))
        .when(~F.col("has_pixels"), F.lit("no_pixels"))
        .when(~F.col("byte_ok"), F.lit("byte_count"))
        .when((F.col("height") != F.col("bh")) | (F.col("width") != F.col("bw")), F.lit("size_mismatch"))
    )
    return f.select(KEY, "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def raster_frame_validation(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the quarantine list of radar files change detection cannot use."""
    report = validation(frame_files(read_table(spark, tables, "radar_frames")))
    return write_table(report, output_path(spark, "radar_quarantine", out_dir))


def mask_ratio(mask: str = "mask") -> Column:
    return F.size(F.filter(mask, lambda x: x == 1)) / F.size(mask)


def overlay_rgb() -> Column:
    """Red, green and blue of each pixel: grey, with changed pixels in red."""
    changed = F.array(F.lit(1.0), F.lit(0.15), F.lit(0.15))
    return F.transform(F.arrays_zip("norm", "mask"), lambda p: F.when(p["mask"] == 1, changed).otherwise(F.array(p["norm"], p["norm"], p["norm"])))


def raster_change_detection(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: compare each frame with its bridge's first frame (name order) and report the changed share."""
    return detect_changes(read_table(spark, tables, "radar_frames"), out_dir)


def detect_changes(raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the unusable-file list, per-frame mask and overlay arrays by bridge, and the frame metadata, which is returned."""
    spark = raw.sparkSession
    files = frame_files(raw)
    write_table(validation(files), output_path(spark, "radar_quarantine", out_dir))
    frames = materialize(change_frames(files, name_order()))
    products = frames.select(KEY, "file_name", "height", "width", "mask", overlay_rgb().alias("overlay_rgb"))
    write_table(products, output_path(spark, "radar_masks", out_dir), partition_by=[KEY])
    meta = frames.select(KEY, "file_name", "frame_date", mask_ratio().alias("mask_ratio"))
    return write_table(meta, output_path(spark, "radar_frame_metadata", out_dir))


def pixel_products(frames: DataFrame) -> DataFrame:
    """Per-pixel heat, wrapped phase, coherence and overlay colour of change frames."""
    f = frames.withColumn("heat", with_scalar("d", F.array_max("d"), lambda x, m: x / (m + F.lit(config.MINMAX_EPS))))
    phase = F.zip_with(
        "norm",
        "base_norm",
        lambda a, b: (
            F.atan2(F.sin(F.lit(10 * math.pi) * (a - b)), F.cos(F.lit(10 * math.pi) * (a - b))) + F.lit(math.pi)
        )
        / F.lit(2 * math.pi),
    )
    coherence = F.transform("heat", lambda h: F.least(F.greatest(F.lit(1.0) - F.lit(0.85) * h, F.lit(0.0)), F.lit(1.0)))
    return f.withColumn("phase", phase).withColumn("coherence", coherence)


def raster_pixel_products(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: per-pixel change products of every used frame (name-order baseline), one row per pixel.

    The per-frame arrays are written partitioned by bridge; the returned table
    explodes them into pixel rows.
    """
    files = frame_files(read_table(spark, tables, "radar_frames"))
    frames = pixel_products(change_frames(files, name_order()))
    arrays = frames.select(KEY, "file_name", "width", "norm", "d", "mask", "heat", "phase", "coherence", overlay_rgb().alias("overlay_rgb"))
    stored = write_table(arrays, output_path(spark, "radar_pixel_products", out_dir), partition_by=[KEY])
    z = stored.select(
        KEY, "file_name", "width",
        F.posexplode(F.arrays_zip("norm", "d", "mask", "heat", "phase", "coherence")).alias("i", "p"),
    )
    masked = F.col("p.mask") == 1
    return z.select(
        KEY,
        "file_name",
        (F.col("i") / F.col("width")).cast("int").alias("row"),
        F.pmod(F.col("i"), F.col("width")).cast("int").alias("col"),
        F.col("p.norm").alias("norm"),
        F.col("p.d").alias("d"),
        F.col("p.mask").cast("int").alias("mask"),
        F.col("p.heat").alias("heat"),
        F.col("p.phase").alias("phase"),
        F.col("p.coherence").alias("coherence"),
        F.when(masked, F.lit(1.0)).otherwise(F.col("p.norm")).alias("overlay_r"),
        F.when(masked, F.lit(0.15)).otherwise(F.col("p.norm")).alias("overlay_g"),
        F.when(masked, F.lit(0.15)).otherwise(F.col("p.norm")).alias("overlay_b"),
    )


def raster_fleet_frame_stats(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: per frame of the fleet, changed share, mean deformation energy and mean coherence.

    The baseline is each bridge's earliest frame (by acquisition date, undated
    last, then name).
    """
    files = frame_files(read_table(spark, tables, "radar_frames"))
    frames = pixel_products(change_frames(files, time_order()))
    n = F.size("heat")
    meta = frames.select(
        KEY,
        "file_name",
        "frame_date",
        mask_ratio().alias("mask_ratio"),
        (F.aggregate("heat", F.lit(0.0), lambda acc, x: acc + x) / n).alias("deformation_energy"),
        (F.aggregate("coherence", F.lit(0.0), lambda acc, x: acc + x) / n).alias("coherence_mean"),
    )
    return write_table(meta, output_path(spark, "radar_fleet_frame_stats", out_dir))
