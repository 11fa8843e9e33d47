"""Outlier detection over the aligned monitoring frame, and the monitoring run summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.operators import isolation_forest
from spanwatch.operators.quantiles import exact_quantiles
from spanwatch.plans import monitoring, raster
from spanwatch.sources.sinks import write_table
from spanwatch.sources.tables import is_stored
from spanwatch.workspace import materialize, output_path

KEY = "bridge_id"
FEATURES = monitoring.ALIGNED_FEATURES


def score_ranges(scored: DataFrame, contamination: float = config.CONTAMINATION) -> DataFrame:
    """Per bridge: rows, range of raw scores, and the ``1 - contamination`` quantile of the scores within that range."""
    stats = scored.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("raw_score").alias("raw_score_min"), F.max("raw_score").alias("raw_score_max")
    )
    placed = scored.select(KEY, "raw_score").join(stats, KEY).withColumn("_s", _in_range())
    return stats.join(exact_quantiles(placed, [KEY], "_s", {"score_cut": 1.0 - contamination}).select(KEY, "score_cut"), KEY, "left")


def _in_range() -> Column:
    low, high = F.col("raw_score_min"), F.col("raw_score_max")
    return F.when(high > low, (F.col("raw_score") - low) / (high - low)).when(low.isNotNull(), F.lit(0.0))


def judge(scored: DataFrame, ranges: DataFrame, cut: float = config.OUTLIER_SCORE_CUT, min_rows: int = config.MIN_OUTLIER_ROWS) -> DataFrame:
    """Replace ``raw_score`` by ``anomaly_score``, its place in the bridge's range, and ``anomaly``.

    A row is an outlier when its score is strictly above the bridge's quantile or at
    least ``cut``.  Bridges whose range comes from fewer than ``min_rows`` rows get 0
    and 0, bridges without a range null and 0.
    """
    few = F.col("rows") < min_rows
    flag = (F.col("anomaly_score") > F.col("score_cut")) | (F.col("anomaly_score") >= F.lit(cut))
    out = scored.join(ranges.select(KEY, "rows", "raw_score_min", "raw_score_max", "score_cut"), KEY, "left")
    out = out.withColumn("anomaly_score", F.when(few, F.lit(0.0)).otherwise(_in_range()))
    out = out.withColumn("anomaly", F.when(few, F.lit(0)).otherwise(F.coalesce(flag.cast("int"), F.lit(0))))
    return out.drop("rows", "raw_score_min", "raw_score_max", "score_cut", "raw_score")


def flag_outliers(scored: DataFrame, contamination: float = config.CONTAMINATION) -> DataFrame:
    """Judge raw scores by their own ranges."""
    return judge(scored, score_ranges(scored, contamination))


def scaled_by(aligned: DataFrame, scaler: DataFrame) -> DataFrame:
    """The features in deviations from the scaler's means; features that were constant keep their distance from the mean."""
    deviation = {c: (F.col(c) - F.col(f"{c}__mean")) / F.when(F.col(f"{c}__sd") > 0, F.col(f"{c}__sd")).otherwise(1.0) for c in FEATURES}
    return aligned.join(scaler, KEY).select(KEY, "fix_id", "timestamp", *[e.alias(c) for c, e in deviation.items()])


def detect(
    aligned: DataFrame, n_trees: int = 100, sample: int = 256, seed: int = config.SEED, contamination: float = config.CONTAMINATION
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(scores, forest table, scaler table with each bridge's score range and cut) for an aligned frame."""
    scaler = materialize(
        aligned.groupBy(KEY).agg(*[F.avg(c).alias(f"{c}__mean") for c in FEATURES], *[F.stddev_pop(c).alias(f"{c}__sd") for c in FEATURES])
    )
    scaled = scaled_by(aligned, scaler)
    forest = materialize(isolation_forest.fit(scaled, [KEY], FEATURES, "fix_id", n_trees, sample, seed=seed))
    raw = materialize(isolation_forest.score(scaled, forest, [KEY], FEATURES, "fix_id").select(KEY, "fix_id", "raw_score"))
    ranges = materialize(score_ranges(raw, contamination))
    scored = judge(aligned.join(raw, [KEY, "fix_id"]), ranges)
    return scored.select(*aligned.columns, "anomaly_score", "anomaly"), forest, scaler.join(ranges, KEY, "left")


def score_with(aligned: DataFrame, forest: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scores and flags of an aligned frame by a stored model; nothing is fitted."""
    known = scaled_by(aligned, scaler)  # the join leaves out bridges that the model doesn't know
    raw = isolation_forest.score(known, forest, [KEY], FEATURES, "fix_id").select(KEY, "fix_id", "raw_score")
    return judge(aligned.select(KEY, "fix_id", "timestamp").join(raw, [KEY, "fix_id"], "left"), scaler)


def outlier_batch_scoring(spark: SparkSession, tables: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Job: score every fix with the stored outlier model, on the scale of the run that trained it.

    Scores of new rows may fall outside 0 to 1.  A model is trained from the tables
    first if none is stored in ``model_dir``, by default the folder of this run.
    """
    model_dir = model_dir or output_path(spark, "outlier_model")
    if not is_stored(spark, f"{model_dir}/features"):
        outlier_detection(spark, tables)
    names = [r.feature for r in spark.read.parquet(f"{model_dir}/features").collect()]
    if sorted(names) != sorted(FEATURES):
        raise ValueError(f"the model in {model_dir} was trained on other features: {', '.join(sorted(set(names) ^ set(FEATURES)))}")
    forest, scaler = (spark.read.parquet(f"{model_dir}/{part}") for part in ("forest", "scaler"))
    scores = score_with(materialize(monitoring.aligned_training_frame(spark, tables)), forest, scaler)
    return write_table(scores.select(KEY, "fix_id", "timestamp", "anomaly_score", "anomaly"), output_path(spark, "outlier_batch_scores", out_dir))


def outlier_detection(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: align the monitoring sources, score every fix with a per-bridge isolation forest and flag outliers.

    Writes the aligned frame, the scores and the model (forest, scaler with
    each bridge's raw score range, and the feature list).
    """
    aligned = write_table(
        monitoring.aligned_training_frame(spark, tables), output_path(spark, "aligned_training_frame", out_dir)
    )
    scores, forest, scaler = detect(aligned)
    stored = write_table(scores, output_path(spark, "outlier_scores", out_dir))
    model_dir = output_path(spark, "outlier_model", out_dir)
    write_table(forest, f"{model_dir}/forest")
    write_table(scaler, f"{model_dir}/scaler")
    write_table(spark.createDataFrame([(c,) for c in FEATURES], "feature string"), f"{model_dir}/features")
    return stored


def monitoring_run_summary(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: run the GNSS, InSAR, sensor, fusion, outlier and raster jobs and report their counts in one row."""
    gnss_disp = monitoring.gnss_preprocess(spark, tables, out_dir)
    gnss = monitoring.gnss_analysis(spark, tables, out_dir)
    insar_norm = monitoring.insar_preprocess(spark, tables, out_dir)
    insar = monitoring.insar_analysis(spark, tables, out_dir)
    sensors = monitoring.sensor_preprocess(spark, tables, out_dir)
    fused = write_table(monitoring.fuse(gnss, insar_norm), output_path(spark, "fused_displacement", out_dir))
    aligned = write_table(
        monitoring.align_features(fused, sensors, gnss, insar), output_path(spark, "aligned_training_frame", out_dir)
    )
    scores, forest, scaler = detect(aligned)
    scores = write_table(scores, output_path(spark, "outlier_scores", out_dir))
    model_dir = output_path(spark, "outlier_model", out_dir)
    write_table(forest, f"{model_dir}/forest")
    write_table(scaler, f"{model_dir}/scaler")
    frames = raster.raster_change_detection(spark, tables, out_dir)

    def n(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    def total(df: DataFrame, c: str):
        return df.agg(F.coalesce(F.sum(c), F.lit(0)).cast("long")).scalar()

    one = spark.range(1)
    return one.select(
        n(gnss_disp).alias("gnss_rows"),
        n(insar_norm).alias("insar_rows"),
        n(sensors).alias("sensor_rows"),
        n(fused).alias("fused_rows"),
        scores.agg(F.count_if(F.col("anomaly") == 1)).scalar().alias("anomaly_count"),
        total(gnss, "threshold_exceeded").alias("gnss_threshold_hits"),
        total(insar, "threshold_exceeded").alias("insar_threshold_hits"),
        n(frames).alias("insar_image_frames"),
    )

