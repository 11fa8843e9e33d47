"""The end-to-end run: monitoring jobs, then fleet training and scoring, summarised in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.plans import modeling, outliers, telemetry

MONITORING_COLUMNS = [
    ("gnss_rows", "bigint"),
    ("insar_rows", "bigint"),
    ("sensor_rows", "bigint"),
    ("fused_rows", "bigint"),
    ("anomaly_count", "bigint"),
    ("gnss_threshold_hits", "bigint"),
    ("insar_threshold_hits", "bigint"),
    ("insar_image_frames", "bigint"),
]
FLEET_COLUMNS = [("fleet_rows", "bigint"), ("fleet_bridges", "bigint"), ("fleet_anomalies", "bigint"), ("fleet_threshold", "double")]


def _nulls(spark: SparkSession, cols: list[tuple[str, str]]) -> DataFrame:
    return spark.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in cols])


def full_monitoring_run(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    skip_monitoring: bool = False,
    skip_fleet: bool = False,
) -> DataFrame:
    """Job: run the monitoring half and the fleet half (training, batch scoring, per-bridge inference).

    Either half can be skipped with its flag; its columns are then null.
    """
    if skip_monitoring:
        mon = _nulls(spark, MONITORING_COLUMNS)
    else:
        mon = outliers.monitoring_run_summary(spark, tables, out_dir)
    if skip_fleet:
        fleet = _nulls(spark, FLEET_COLUMNS)
    else:
        trained = modeling.train_risk_model(spark, tables, out_dir=out_dir)
        preds = modeling.fleet_batch_scoring(spark, tables, out_dir, bundle=trained["bundle"])
        modeling.asset_inference(spark, tables, out_dir, bundle=trained["bundle"])
        clean = telemetry.clean_records(spark, tables)
        fleet = spark.range(1).select(
            clean.agg(F.count(F.lit(1))).scalar().alias("fleet_rows"),
            clean.agg(F.count_distinct("bridge_id")).scalar().alias("fleet_bridges"),
            preds.agg(F.count_if(F.col("anomaly") == 1)).scalar().alias("fleet_anomalies"),
            F.lit(float(trained["threshold"])).alias("fleet_threshold"),
        )
    cols = [mon.select(F.col(n).cast(t)).scalar().alias(n) for n, t in MONITORING_COLUMNS]
    cols += [fleet.select(F.col(n).cast(t)).scalar().alias(n) for n, t in FLEET_COLUMNS]
    return spark.range(1).select(*cols)
