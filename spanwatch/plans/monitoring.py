"""Displacement monitoring: GNSS, InSAR and sensor preprocessing, fusion and alignment.

Each job reads the raw table, checks its schema, computes per-bridge results
and writes its table (replacing the previous one).  The building blocks are
plain DataFrame functions so the jobs compose into the monitoring run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.functions.columns import nan_to_null, parse_decimal_text
from spanwatch.operators.asof import RightInput, nearest_asof
from spanwatch.operators.keyed import first_values
from spanwatch.operators.series import POS, Series, interpolate_linear
from spanwatch.sources.sinks import write_table
from spanwatch.sources.tables import read_table, require_any, require_columns
from spanwatch.workspace import materialize, output_path

KEY = "bridge_id"

GNSS_REQUIRED = ["bridge_id", "timestamp", "x", "y", "z"]
INSAR_REQUIRED = ["bridge_id", "timestamp"]
INSAR_VALUES = ["los_displacement", "los_disp_norm"]
SENSOR_CHANNELS = [
    "temperature_c",
    "humidity_pct",
    "vibration_rms",
    "strain_ue",
    "tilt_x_deg",
    "tilt_y_deg",
    "acoustic_db",
]
SENSOR_FEATURES = [*SENSOR_CHANNELS, "vibration_rms_roll3", "strain_gradient", "acoustic_roll3"]
GNSS_FEATURES = ["horizontal_mm", "vertical_mm", "total_mm", "threshold_exceeded"]
INSAR_FEATURES = ["los_disp_norm", "abs_los_disp", "threshold_exceeded"]
FUSED_FEATURES = ["gnss_dz_mm", "los_disp_norm", "fused_disp"]
ALIGNED_FEATURES = (
    FUSED_FEATURES
    + [f"sensor_{c}" for c in SENSOR_FEATURES]
    + [f"gnss_{c}" for c in GNSS_FEATURES]
    + [f"insar_{c}" for c in INSAR_FEATURES]
)


# ---------------------------------------------------------------- GNSS


def gnss_fixes(raw: DataFrame) -> DataFrame:
    """Distinct fixes (repeated fix_id rows are copies) with NaN read as null."""
    require_columns(raw, "gnss_positions", GNSS_REQUIRED)
    require_columns(raw, "gnss_positions", ["fix_id"])
    return raw.select(
        KEY, "fix_id", "timestamp", *[nan_to_null(c).alias(c) for c in ("x", "y", "z")]
    ).dropDuplicates(["fix_id"])


def gnss_displacement(fixes: DataFrame) -> DataFrame:
    """dx, dy, dz of each fix from its bridge's first fix (by time, then fix_id), in metres."""
    base = first_values(fixes, [KEY], ["timestamp", "fix_id"], ["x", "y", "z"])
    return fixes.join(base, KEY).select(
        KEY,
        "fix_id",
        "timestamp",
        *[(F.col(c) - F.col(f"first_{c}")).alias(f"d{c}") for c in ("x", "y", "z")],
    )


def gnss_magnitudes(disp: DataFrame, alert_mm: float = config.GNSS_VERTICAL_ALERT_MM) -> DataFrame:
    """Horizontal, signed vertical and 3-D millimetre magnitudes and the vertical alert flag."""
    dx, dy, dz = F.col("dx"), F.col("dy"), F.col("dz")
    vertical = dz * F.lit(1000.0)
    return disp.select(
        KEY,
        "fix_id",
        "timestamp",
        (F.lit(1000.0) * F.sqrt(dx * dx + dy * dy)).alias("horizontal_mm"),
        vertical.alias("vertical_mm"),
        (F.lit(1000.0) * F.sqrt(dx * dx + dy * dy + dz * dz)).alias("total_mm"),
        F.coalesce((F.abs(vertical) >= F.lit(alert_mm)).cast("int"), F.lit(0)).alias("threshold_exceeded"),
    )


def gnss_analysis_frame(raw: DataFrame, alert_mm: float = config.GNSS_VERTICAL_ALERT_MM) -> DataFrame:
    return gnss_magnitudes(gnss_displacement(gnss_fixes(raw)), alert_mm)


def gnss_preprocess(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: displacement of every GNSS fix from its bridge's first fix, written as a table."""
    disp = gnss_displacement(gnss_fixes(read_table(spark, tables, "gnss_positions")))
    return write_table(disp, output_path(spark, "gnss_displacement", out_dir))


def gnss_analysis(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: millimetre magnitudes and the 5 mm vertical alert of every GNSS fix, written as a table."""
    frame = gnss_analysis_frame(read_table(spark, tables, "gnss_positions"))
    return write_table(frame, output_path(spark, "gnss_analysis", out_dir))


def gnss_drift(raw: DataFrame) -> DataFrame:
    """Complete fixes as millimetre offsets from the bridge's first fix, with 3-D drift.

    Fixes with any null offset are dropped after the baseline is taken, so a
    baseline with a null coordinate drops its bridge.
    """
    disp = gnss_displacement(gnss_fixes(raw))
    mm = disp.select(
        KEY,
        "fix_id",
        "timestamp",
        *[(F.col(f"d{c}") * F.lit(1000.0)).alias(f"{c}_mm") for c in ("x", "y", "z")],
    ).dropna(subset=["x_mm", "y_mm", "z_mm"])
    x, y, z = F.col("x_mm"), F.col("y_mm"), F.col("z_mm")
    return mm.withColumn("total_mm", F.sqrt(x * x + y * y + z * z))


def gnss_drift_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the dashboard's GNSS drift series of every bridge."""
    return gnss_drift(read_table(spark, tables, "gnss_positions"))


def gnss_drift_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Query: per bridge, complete fixes, peak 3-D drift and vertical span."""
    drift = gnss_drift(read_table(spark, tables, "gnss_positions"))
    return drift.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("total_mm").alias("peak_drift_mm"),
        (F.max("z_mm") - F.min("z_mm")).alias("vertical_span_mm"),
    )


# ---------------------------------------------------------------- InSAR


def insar_observations(raw: DataFrame) -> DataFrame:
    """Distinct acquisitions with both value columns present (absent ones as null)."""
    require_columns(raw, "insar_series", INSAR_REQUIRED)
    require_any(raw, "insar_series", INSAR_VALUES)
    values = [
        (nan_to_null(c) if c in raw.columns else F.lit(None)).cast("double").alias(c) for c in INSAR_VALUES
    ]
    return raw.select(KEY, "obs_id", "timestamp", *values).dropDuplicates(["obs_id"])


def insar_normalized(obs: DataFrame) -> DataFrame:
    """Line-of-sight displacement relative to the bridge's first acquisition, in mm.

    A bridge delivered as cumulative ``los_displacement`` is re-referenced to its
    first row (all null when that value is null); a bridge delivered already
    normalised passes ``los_disp_norm`` through.
    """
    per_bridge = obs.groupBy(KEY).agg(
        F.bool_or(F.col("los_displacement").isNotNull()).alias("has_los"),
        F.min_by(F.col("los_displacement"), F.struct("timestamp", "obs_id")).alias("first_los"),
    )
    norm = F.when(F.col("has_los"), F.col("los_displacement") - F.col("first_los")).otherwise(F.col("los_disp_norm"))
    return obs.join(per_bridge, KEY).select(KEY, "obs_id", "timestamp", norm.alias("los_disp_norm"))


def insar_flags(norm: DataFrame, alert_mm: float = config.INSAR_ALERT_MM) -> DataFrame:
    """Absolute displacement and the alert flag (0 when the value is null)."""
    a = F.abs(F.col("los_disp_norm"))
    return norm.select(
        KEY,
        "obs_id",
        "timestamp",
        "los_disp_norm",
        a.alias("abs_los_disp"),
        F.coalesce((a >= F.lit(alert_mm)).cast("int"), F.lit(0)).alias("threshold_exceeded"),
    )


def insar_analysis_frame(raw: DataFrame, alert_mm: float = config.INSAR_ALERT_MM) -> DataFrame:
    return insar_flags(insar_normalized(insar_observations(raw)), alert_mm)


def insar_preprocess(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: InSAR series relative to each bridge's first acquisition, written as a table."""
    norm = insar_normalized(insar_observations(read_table(spark, tables, "insar_series")))
    return write_table(norm, output_path(spark, "insar_normalized", out_dir))


def insar_analysis(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: InSAR acquisitions with the 8 mm alert flag, written as a table."""
    frame = insar_analysis_frame(read_table(spark, tables, "insar_series"))
    return write_table(frame, output_path(spark, "insar_analysis", out_dir))


# ---------------------------------------------------------------- sensors


def sensor_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings with channel text parsed to numbers."""
    require_columns(raw, "sensor_readings", ["bridge_id", "timestamp", "reading_id"])
    channels = [
        (parse_decimal_text(c) if c in raw.columns else F.lit(None)).cast("double").alias(c) for c in SENSOR_CHANNELS
    ]
    return raw.select(KEY, "reading_id", "timestamp", *channels).dropDuplicates(["reading_id"])


def sensor_features_frame(readings: DataFrame) -> DataFrame:
    """Gap-filled channels with 3-row rolling means and the strain gradient per bridge."""
    s = Series(readings, [KEY], ["timestamp", "reading_id"], ts="timestamp", lookback=2)
    s = interpolate_linear(s, SENSOR_CHANNELS)
    strain = F.col("strain_ue")
    out = s.with_window_columns(
        {
            "vibration_rms_roll3": F.avg("vibration_rms").over(s.rows(2)),
            "acoustic_roll3": F.avg("acoustic_db").over(s.rows(2)),
            "strain_gradient": F.when(F.col(POS) == 0, F.lit(0.0)).otherwise(
                F.coalesce(strain - s.lag(strain), F.lit(0.0))
            ),
        }
    ).finish()
    return out.select(KEY, "reading_id", "timestamp", *SENSOR_FEATURES)


def sensor_preprocess(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: parsed, gap-filled sensor channels with rolling and gradient features, written as a table."""
    frame = sensor_features_frame(sensor_readings(read_table(spark, tables, "sensor_readings")))
    return write_table(frame, output_path(spark, "sensor_features", out_dir))


# ---------------------------------------------------------------- fusion


def fuse(
    gnss: DataFrame,
    insar_norm: DataFrame,
    w_gnss: float = config.FUSION_WEIGHT_GNSS,
    w_insar: float = config.FUSION_WEIGHT_INSAR,
) -> DataFrame:
    """Each GNSS fix with its bridge's nearest InSAR value and the weighted blend."""
    left = gnss.select(KEY, "fix_id", "timestamp", F.col("vertical_mm").alias("gnss_dz_mm"))
    right = RightInput(insar_norm, "timestamp", "obs_id", {"los_disp_norm": "los_disp_norm"})
    matched = nearest_asof(left, [right], [KEY], "timestamp", "fix_id")
    fused = F.lit(w_gnss) * F.col("gnss_dz_mm") + F.lit(w_insar) * F.col("los_disp_norm")
    return matched.select(KEY, "fix_id", "timestamp", "gnss_dz_mm", "los_disp_norm", fused.alias("fused_disp"))


def displacement_fusion(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: GNSS fixes fused with the nearest InSAR acquisition, written as a table."""
    gnss = gnss_analysis_frame(read_table(spark, tables, "gnss_positions"))
    insar = insar_normalized(insar_observations(read_table(spark, tables, "insar_series")))
    return write_table(fuse(gnss, insar), output_path(spark, "fused_displacement", out_dir))


# ---------------------------------------------------------------- alignment


def align_features(fused: DataFrame, sensors: DataFrame | None, gnss: DataFrame | None, insar: DataFrame | None) -> DataFrame:
    """The outlier model's input frame: every fused fix with its nearest sensor, GNSS and InSAR rows.

    Absent inputs give null columns.  Afterwards every feature is filled
    linearly by row position within the bridge.
    """
    rights = []
    names = []
    for prefix, df, tie, cols in (
        ("sensor_", sensors, "reading_id", SENSOR_FEATURES),
        ("gnss_", gnss, "fix_id", GNSS_FEATURES),
        ("insar_", insar, "obs_id", INSAR_FEATURES),
    ):
        if df is None:
            continue
        mapping = {f"{prefix}{c}": c for c in cols}
        rights.append(RightInput(df, "timestamp", tie, mapping))
        names += list(mapping)
    matched = nearest_asof(fused, rights, [KEY], "timestamp", "fix_id") if rights else fused
    cols = [
        (F.col(c) if c in matched.columns else F.lit(None)).cast("double").alias(c) for c in ALIGNED_FEATURES
    ]
    frame = matched.select(KEY, "fix_id", "timestamp", *cols)
    s = Series(frame, [KEY], ["timestamp", "fix_id"], ts="timestamp")
    return interpolate_linear(s, ALIGNED_FEATURES).finish().select(KEY, "fix_id", "timestamp", *ALIGNED_FEATURES)


def aligned_training_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the aligned, gap-filled feature frame of every fused GNSS fix.

    The two sources built on series plans (sensor features and the fusion)
    are stored once in the checkpoint folder, which keeps the plans of the
    stacked series stages flat; the GNSS and InSAR frames are plain aggregates.
    """
    gnss = gnss_analysis_frame(read_table(spark, tables, "gnss_positions"))
    insar_norm = insar_normalized(insar_observations(read_table(spark, tables, "insar_series")))
    sensors = materialize(sensor_features_frame(sensor_readings(read_table(spark, tables, "sensor_readings"))))
    fused = materialize(fuse(gnss, insar_norm))
    return align_features(fused, sensors, gnss, insar_flags(insar_norm))


def standardize(frame: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per bridge z-scores with the population deviation; a constant feature gives 0."""
    features = features or [c for c in frame.columns if c not in (KEY, "fix_id", "timestamp")]
    stats = frame.groupBy(KEY).agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in features],
    )
    z = {}
    for c in features:
        mu, sd = F.col(f"_mu_{c}"), F.col(f"_sd_{c}")
        z[c] = F.when(F.col(c).isNull(), F.lit(None)).when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - mu) / sd)
    return frame.join(stats, KEY, "left").select(
        *[c for c in frame.columns if c not in features], *[z[c].alias(c) for c in features]
    )


def standard_scaled_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the aligned frame standardised per bridge."""
    frame = aligned_training_frame(spark, tables)
    return standardize(frame, ALIGNED_FEATURES).select(KEY, "fix_id", "timestamp", *ALIGNED_FEATURES)
