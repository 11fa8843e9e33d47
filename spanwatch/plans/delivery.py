"""The monitoring jobs on a delivered folder of files, whatever sources it holds.

Layout: ``gnss/``, ``insar/`` and ``sensors/`` hold CSV files with headers, at any
depth, and ``radar/<bridge_id>/`` image files.  A source can be absent for one
bridge or for all; what depends on it stays empty.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.plans import monitoring, raster
from spanwatch.sources.images import read_image_folder
from spanwatch.sources.sinks import write_table
from spanwatch.sources.tables import is_stored, read_series_csv
from spanwatch.workspace import output_path

KEY = "bridge_id"
#: Columns that a file of each series needs, the row id first, and those that hold numbers.
SERIES = {
    "gnss": (["fix_id", *monitoring.GNSS_REQUIRED], ["x", "y", "z"]),
    "insar": (["obs_id", *monitoring.INSAR_REQUIRED], monitoring.INSAR_VALUES),
    "sensors": (["reading_id", KEY, "timestamp"], []),
}
COUNTS = ["gnss_rows", "gnss_hits", "insar_rows", "insar_hits", "sensor_rows", "image_frames"]
PEAKS = ["peak_vibration", "peak_fused_mm", "peak_mask_ratio"]


def read_series(spark: SparkSession, folder: str, source: str) -> DataFrame | None:
    """One source's rows, or None if the delivery lacks it; missing columns are named in the error."""
    path = f"{folder.rstrip('/')}/{source}"
    if not is_stored(spark, path):
        return None
    required, numeric = SERIES[source]
    rows = read_series_csv(spark, path, source, required, numeric)
    return rows.withColumn(required[0], F.col(required[0]).cast("long"))


def run_delivery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Job: run the monitoring jobs on the files in ``folder`` and report each bridge's counts and peaks.

    Writes the tables of the jobs whose sources are present: analyses, sensor features,
    fusion, the aligned training frame, radar frame metadata and the list of images
    that can't be decoded or differ in size.
    """

    staging = output_path(spark, f"delivery_staging/{uuid.uuid4().hex}")

    def save(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, output_path(spark, name, out_dir))

    reports = []

    def report(df: DataFrame, **measures) -> None:
        reports.append(df.groupBy(KEY).agg(*[m.alias(name) for name, m in measures.items()]))

    # Several jobs read each source, and opening its many small files takes long, so that is done once.
    raw = {source: None if (rows := read_series(spark, folder, source)) is None else write_table(rows, f"{staging}/{source}") for source in SERIES}
    gnss = insar = sensors = None
    if raw["gnss"] is not None:
        gnss = save(monitoring.gnss_analysis_frame(raw["gnss"]), "gnss_analysis")
        report(gnss, gnss_rows=F.count("*"), gnss_hits=F.sum("threshold_exceeded"))
    if raw["insar"] is not None:
        insar = save(monitoring.insar_analysis_frame(raw["insar"]), "insar_analysis")
        report(insar, insar_rows=F.count("*"), insar_hits=F.sum("threshold_exceeded"))
    if raw["sensors"] is not None:
        sensors = save(monitoring.sensor_features_frame(monitoring.sensor_readings(raw["sensors"])), "sensor_features")
        report(sensors, sensor_rows=F.count("*"), peak_vibration=F.max("vibration_rms_roll3"))
    if gnss is not None:
        nothing = spark.createDataFrame([], f"{KEY} string, obs_id long, timestamp timestamp_ntz, los_disp_norm double")
        fused = save(monitoring.fuse(gnss, nothing if insar is None else insar), "fused_displacement")
        save(monitoring.align_features(fused, sensors, gnss, insar), "aligned_training_frame")
        report(fused, peak_fused_mm=F.max(F.abs("fused_disp")))
    if is_stored(spark, radar := f"{folder.rstrip('/')}/radar"):
        images = write_table(read_image_folder(spark, radar), f"{staging}/radar")
        report(images, image_frames=F.lit(None).cast("long"))  # bridges whose files are all unusable have a row too
        report(raster.detect_changes(images, out_dir), image_frames=F.count("*"), peak_mask_ratio=F.max("mask_ratio"))
    if not reports:
        raise FileNotFoundError(f"{folder} holds none of {', '.join([*SERIES, 'radar'])}")
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    known = [F.max(c).alias(c) if c in together.columns else F.lit(None).alias(c) for c in COUNTS + PEAKS]
    found = together.groupBy(KEY).agg(*known)
    order = ["gnss_rows", "gnss_hits", "insar_rows", "insar_hits", "sensor_rows", "peak_vibration", "peak_fused_mm", "image_frames", "peak_mask_ratio"]
    typed = {c: F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in COUNTS} | {c: F.col(c).cast("double") for c in PEAKS}
    return save(found.select(KEY, *[typed[c].alias(c) for c in order]), "delivery_report")
