"""The wide telemetry feed: lenient reading, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwatch.functions.columns import nan_to_null, parse_event_time

# The sixteen core structural signals of the feed.
CORE_SIGNALS = [
    "Strain_microstrain",
    "Deflection_mm",
    "Vibration_ms2",
    "Tilt_deg",
    "Displacement_mm",
    "Crack_Propagation_mm",
    "Cable_Member_Tension_kN",
    "Bearing_Joint_Forces_kN",
    "Modal_Frequency_Hz",
    "Structural_Health_Index_SHI",
    "Probability_of_Failure_PoF",
    "Acoustic_Emissions_levels",
    "Vehicle_Load_tons",
    "Traffic_Volume_vph",
    "Dynamic_Load_Distribution_percent",
    "Simulated_Localized_Stress_Index",
]

# Inputs of the risk label besides the failure probability.
LABEL_INPUTS = ["Maintenance_Alert", "Anomaly_Detection_Score", "Flood_Event_Flag", "High_Winds_Storms"]

# Provider forecasts of the health index, never model inputs.
FORECASTS = ["SHI_Predicted_24h_Ahead", "SHI_Predicted_7d_Ahead", "SHI_Predicted_30d_Ahead"]

# Columns of the clean table, in order.
CLEAN_COLUMNS = [
    "record_id", "bridge_id", "timestamp", "received_at",
    *CORE_SIGNALS,
    "Maintenance_Alert", "Anomaly_Detection_Score", "Flood_Event_Flag", "High_Winds_Storms",
    *FORECASTS,
    "Vibration_Anomaly_Location", "Soil_Settlement_mm", "Temperature_C", "Humidity_percent",
    "Localized_Strain_Hotspot", "Bridge_Mood_Meter", "Estimated_Repair_Cost_USD_incremental",
    "Water_Level_m", "Simulated_Water_Flow_m3s",
]

QUARANTINE_COLUMNS = ["record_id", "bridge_id", "Timestamp", "received_at", "reason"]


def _typed(raw: DataFrame) -> DataFrame:
    """Parse the event time and turn NaN into null in every double column."""
    exprs = []
    for name, dtype in raw.dtypes:
        if name == "Timestamp":
            exprs.append(F.col("Timestamp").alias("_ts_text"))
            exprs.append(parse_event_time("Timestamp").alias("timestamp"))
        elif dtype in ("double", "float"):
            exprs.append(nan_to_null(name).cast("double").alias(name))
        else:
            exprs.append(F.col(name))
    return raw.select(*exprs)


def quarantine_reason() -> F.Column:
    """Why a row cannot be used, or null when it can."""
    ts_text = F.col("_ts_text")
    return (
        F.when(F.col("bridge_id").isNull(), F.lit("missing_bridge"))
        .when(ts_text.isNull() | (F.trim(ts_text) == ""), F.lit("missing_time"))
        .when(F.col("timestamp").isNull(), F.lit("unparseable_time"))
    )


def typed_feed(raw: DataFrame) -> DataFrame:
    """The raw feed with the parsed ``timestamp``, the raw text as ``_ts_text``, NaN as null and ``_reason``."""
    return _typed(raw).withColumn("_reason", quarantine_reason())


def split_telemetry(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (clean, quarantine).

    Clean rows have a bridge and a real event time; ``Timestamp`` is replaced by
    the parsed ``timestamp``.  Repeated ``record_id`` rows are copies, so one is
    kept; the de-duplication aggregates map-side before the shuffle.
    """
    typed = typed_feed(raw)
    clean = typed.filter(F.col("_reason").isNull()).select(*[c for c in CLEAN_COLUMNS if c in typed.columns])
    quarantine = typed.filter(F.col("_reason").isNotNull()).select(
        "record_id", "bridge_id", F.col("_ts_text").alias("Timestamp"), "received_at", F.col("_reason").alias("reason")
    )
    if dedupe:
        clean = clean.dropDuplicates(["record_id"])
        quarantine = quarantine.dropDuplicates(["record_id"])
    return clean, quarantine


def stand_in_scores(clean: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Risk scores taken from the provider's anomaly score (0 when missing).

    Used by the fleet reports when no trained model is supplied.
    """
    p = F.coalesce(F.col("Anomaly_Detection_Score"), F.lit(0.0))
    return clean.withColumn("anomaly_probability", p).withColumn(
        "anomaly", (F.col("anomaly_probability") >= F.lit(threshold)).cast("int")
    )
