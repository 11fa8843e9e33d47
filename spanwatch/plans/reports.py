"""Fleet reports: the roll-ups, rankings and counts behind the monitoring dashboard.

Report functions take a predictions frame (``record_id``, ``bridge_id``,
``timestamp``, ``anomaly_probability``, ``anomaly`` and any signal columns).
The query functions score clean records with the feed provider's own anomaly
score as a stand-in, so the reports can run before a model is trained; pass a
model's predictions to the report functions for model-based reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.functions.columns import is_image_file
from spanwatch.operators import evaluation
from spanwatch.plans import monitoring, telemetry
from spanwatch.sources.tables import read_table
from spanwatch.sources.telemetry import stand_in_scores

KEY = "bridge_id"
REGISTRY_COLUMNS = ["bridge_name", "lat", "lon", "city", "region"]


def stand_in_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Clean records scored with the provider's anomaly score (0 when missing), flagged at 0.5."""
    return stand_in_scores(telemetry.clean_records(spark, tables), config.STAND_IN_THRESHOLD)


def risk_order() -> list[Column]:
    """Most probable first, then earlier, then smaller record id."""
    return [F.col("anomaly_probability").desc(), F.col("timestamp").asc(), F.col("record_id").asc()]


def ranked(pred: DataFrame, k: int) -> DataFrame:
    """The ``k`` most probable records per bridge with their 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial per-partition limit
    before the shuffle, so at most ``k`` rows per bridge and task move.
    """
    w = Window.partitionBy(KEY).orderBy(*risk_order())
    return pred.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


# ---------------------------------------------------------------- roll-ups


def risk_summary(pred: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registry bridge with its flagged count and average and peak probability (zeros when absent)."""
    agg = pred.groupBy(KEY).agg(
        F.count_if(F.col("anomaly") == 1).alias("anomaly_count"),
        F.avg("anomaly_probability").alias("avg_probability"),
        F.max("anomaly_probability").alias("max_probability"),
    )
    return registry.select(KEY, *REGISTRY_COLUMNS).join(agg, KEY, "left").select(
        KEY,
        *REGISTRY_COLUMNS,
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"),
        F.coalesce(F.col("avg_probability"), F.lit(0.0)).alias("avg_probability"),
        F.coalesce(F.col("max_probability"), F.lit(0.0)).alias("max_probability"),
    )


def fleet_risk_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the dashboard's per-bridge risk roll-up over the registry."""
    return risk_summary(stand_in_predictions(spark, tables), read_table(spark, tables, "bridge_registry"))


def kpis(pred: DataFrame) -> DataFrame:
    """Bridges reporting, flagged records and peak risk."""
    return pred.agg(
        F.count_distinct(KEY).alias("bridges"),
        F.count_if(F.col("anomaly") == 1).alias("total_anomalies"),
        F.max("anomaly_probability").alias("peak_risk"),
    )


def fleet_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Query: fleet headline numbers."""
    return kpis(stand_in_predictions(spark, tables))


def run_summary(pred: DataFrame, threshold: float | Column) -> DataFrame:
    """Records scored, bridges covered, records flagged and the threshold used."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("bridges"),
        F.count_if(F.col("anomaly") == 1).alias("anomalies"),
    ).select("*", t.cast("double").alias("threshold"))


def scoring_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Query: summary of a scoring run with the stand-in score."""
    return run_summary(stand_in_predictions(spark, tables), config.STAND_IN_THRESHOLD)


# ---------------------------------------------------------------- rankings


def top_risk(pred: DataFrame, k: int = 180) -> DataFrame:
    return ranked(pred, k).select(KEY, "record_id", "timestamp", "anomaly_probability", F.col("rank").cast("int"))


def top_risk_events(spark: SparkSession, tables: str, k: int = 180) -> DataFrame:
    """Query: each bridge's 180 highest-risk records, flagged or not."""
    return top_risk(stand_in_predictions(spark, tables), k)


LEDGER_COLUMNS = [
    "Vibration_Anomaly_Location",
    "Localized_Strain_Hotspot",
    "Deflection_mm",
    "Displacement_mm",
    "Vibration_ms2",
    "Probability_of_Failure_PoF",
    "Structural_Health_Index_SHI",
]


def ledger(pred: DataFrame, k: int = 350) -> DataFrame:
    flagged = pred.filter(F.col("anomaly") == 1)
    return ranked(flagged, k).select(
        KEY, "record_id", F.col("rank").cast("int"), "timestamp", "anomaly_probability", *LEDGER_COLUMNS
    )


def anomaly_ledger(spark: SparkSession, tables: str, k: int = 350) -> DataFrame:
    """Query: per bridge, its flagged records, most probable first, at most 350."""
    return ledger(stand_in_predictions(spark, tables), k)


def peak_rows(pred: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each bridge's most probable record (earliest, then smallest id, on a tie).

    A per-bridge ``min_by`` aggregate combines map-side, so no task holds a
    bridge's rows.
    """
    extra = extra or []
    order = F.struct(-F.col("anomaly_probability"), F.col("timestamp"), F.col("record_id"))
    best = F.min_by(F.struct("record_id", "timestamp", "anomaly_probability", *extra), order)
    return pred.groupBy(KEY).agg(best.alias("_b")).select(
        KEY, *[F.col(f"_b.{c}").alias(c) for c in ["record_id", "timestamp", "anomaly_probability", *extra]]
    )


def peak_risk_row(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the record the explainer works on for each bridge."""
    return peak_rows(stand_in_predictions(spark, tables))


def hotspot_layout(pred: DataFrame, k: int = 180) -> DataFrame:
    """Schematic deck, cable or pier positions of each bridge's top-risk records.

    Works on at most ``k`` rows per bridge, so the per-bridge windows are small.
    """
    top = ranked(pred, k).select(
        KEY, "record_id", "rank", "anomaly_probability", "Simulated_Localized_Stress_Index", "Vibration_Anomaly_Location"
    )
    b = Window.partitionBy(KEY)
    s = F.col("Simulated_Localized_Stress_Index")
    kk = F.count(F.lit(1)).over(b)
    has_stress = F.count(s).over(b) > 0
    ratio_stress = (s - F.min(s).over(b)) / (F.max(s).over(b) - F.min(s).over(b) + F.lit(config.MINMAX_EPS))
    ratio_rank = F.when(kk == 1, F.lit(0.05)).otherwise(
        F.lit(0.05) + F.lit(0.9) * (F.col("rank") - 1) / (kk - 1)
    )
    ratio = F.when(has_stress, ratio_stress).otherwise(ratio_rank)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    loc = F.translate(F.coalesce(F.col("Vibration_Anomaly_Location"), F.lit("Deck")), upper, lower)
    is_cable = loc.contains("cable")
    is_pier = loc.contains("pier")
    by_rank = Window.partitionBy(KEY).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    cable_no = F.sum(is_cable.cast("int")).over(by_rank)
    x0 = F.lit(70.0) + F.lit(860.0) * F.col("_ratio")
    y = F.when(F.col("_cable"), F.when(F.pmod(F.col("_cable_no"), F.lit(2)) == 1, F.lit(-19.0)).otherwise(F.lit(19.0))).otherwise(F.lit(0.0))
    z = F.when(F.col("_pier"), F.lit(7.0)).when(F.col("_cable"), F.lit(52.0)).otherwise(F.lit(20.0))
    x = F.when(F.col("_pier"), F.when(x0 < 500, F.lit(250.0)).otherwise(F.lit(750.0))).otherwise(x0)
    p = F.least(F.greatest(F.col("anomaly_probability"), F.lit(0.0)), F.lit(1.0))
    return (
        top.select(
            KEY, "record_id", "rank", "anomaly_probability",
            ratio.alias("_ratio"), is_cable.alias("_cable"), is_pier.alias("_pier"), cable_no.alias("_cable_no"),
        )
        .select(KEY, "record_id", F.col("rank").cast("int"), x.alias("x"), y.alias("y"), z.alias("z"), p.alias("_p"))
        .withColumn("z_top", F.col("z") + F.lit(10.0) + F.lit(48.0) * F.col("_p"))
        .drop("_p")
    )


def hotspot_positions(spark: SparkSession, tables: str, k: int = 180) -> DataFrame:
    """Query: the 3-D view's positions of each bridge's top-risk records."""
    return hotspot_layout(stand_in_predictions(spark, tables), k)


# ---------------------------------------------------------------- boards and counts


def alert_board(registry: DataFrame, gnss: DataFrame, insar: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per registry bridge with threshold hits, rule positives and peak movements."""
    g = gnss.groupBy(KEY).agg(
        F.sum("threshold_exceeded").cast("long").alias("gnss_hits"),
        F.max(F.abs("vertical_mm")).alias("max_abs_vertical_mm"),
    )
    i = insar.groupBy(KEY).agg(
        F.sum("threshold_exceeded").cast("long").alias("insar_hits"),
        F.max("abs_los_disp").alias("max_abs_los_mm"),
    )
    r = labels.groupBy(KEY).agg(F.count_if(F.col("label") == 1).alias("rule_positives"))
    return (
        registry.select(KEY)
        .join(g, KEY, "left")
        .join(i, KEY, "left")
        .join(r, KEY, "left")
        .select(
            KEY,
            F.coalesce("gnss_hits", F.lit(0)).cast("long").alias("gnss_hits"),
            F.coalesce("insar_hits", F.lit(0)).cast("long").alias("insar_hits"),
            F.coalesce("rule_positives", F.lit(0)).cast("long").alias("rule_positives"),
            "max_abs_vertical_mm",
            "max_abs_los_mm",
        )
    )


def bridge_alert_board(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the per-bridge alert board."""
    return alert_board(
        read_table(spark, tables, "bridge_registry"),
        monitoring.gnss_analysis_frame(read_table(spark, tables, "gnss_positions")),
        monitoring.insar_analysis_frame(read_table(spark, tables, "insar_series")),
        telemetry.labelled(telemetry.clean_records(spark, tables)),
    )


def source_counts(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Per-bridge row counts of each monitoring source (distinct ids)."""
    def distinct_ids(table: str, id_col: str, name: str) -> DataFrame:
        return (
            read_table(spark, tables, table)
            .select(KEY, id_col)
            .dropDuplicates([id_col])
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias(name))
        )

    return {
        "gnss_rows": distinct_ids("gnss_positions", "fix_id", "gnss_rows"),
        "insar_rows": distinct_ids("insar_series", "obs_id", "insar_rows"),
        "sensor_rows": distinct_ids("sensor_readings", "reading_id", "sensor_rows"),
    }


def modality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Query: per registry bridge, its telemetry records, GNSS fixes, InSAR acquisitions, sensor readings and images."""
    registry = read_table(spark, tables, "bridge_registry").select(KEY)
    tele = telemetry.clean_records(spark, tables).groupBy(KEY).agg(F.count(F.lit(1)).alias("telemetry_rows"))
    frames = read_table(spark, tables, "radar_frames")
    images = frames.filter(is_image_file("file_name")).groupBy(KEY).agg(F.count(F.lit(1)).alias("image_frames"))
    out = registry.join(tele, KEY, "left")
    for name, df in source_counts(spark, tables).items():
        out = out.join(df, KEY, "left")
    out = out.join(images, KEY, "left")
    cols = ["telemetry_rows", "gnss_rows", "insar_rows", "sensor_rows", "image_frames"]
    return out.select(KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


# ---------------------------------------------------------------- metrics of the stand-in score


def labelled_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Clean records with the rule label, the stand-in score ``p`` and its flag."""
    pred = stand_in_predictions(spark, tables)
    return telemetry.labelled(pred).select(
        "record_id", "label", F.col("anomaly_probability").alias("p"), "anomaly"
    )


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Query: repeatable 70/15/15 train/validation/test split within each label class."""
    lab = telemetry.labelled(telemetry.clean_records(spark, tables)).select("record_id", "label")
    return evaluation.stratified_split(lab).select("record_id", "label", "split")


def class_balance_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Query: class weights that balance the rule label."""
    lab = telemetry.labelled(telemetry.clean_records(spark, tables))
    return evaluation.class_weights(lab)


def best_f1_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the stand-in score threshold with the best F1 against the rule label."""
    return evaluation.best_f1_threshold(labelled_scores(spark, tables))


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Query: confusion counts and rates of the stand-in flag against the rule label."""
    return evaluation.classification_metrics(labelled_scores(spark, tables))


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Query: average precision of the stand-in score against the rule label."""
    return evaluation.average_precision(labelled_scores(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Query: ROC AUC of the stand-in score against the rule label."""
    return evaluation.roc_auc(labelled_scores(spark, tables))
