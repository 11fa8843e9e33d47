"""Jobs that turn monitoring series into incidents: alert episodes, outages, fault ramps, and checks of outliers and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.operators.asof import RightInput, nearest_asof
from spanwatch.operators.quantiles import exact_quantiles
from spanwatch.operators.series import Series
from spanwatch.plans import monitoring, outliers, telemetry
from spanwatch.sources.tables import read_table

KEY = "bridge_id"
#: Usual time between two rows of a bridge, in hours.
INTERVAL_HOURS = {"gnss": 24, "insar": 12 * 24, "sensor": 12}
#: Health forecasts of the feed and how many hours ahead they look.
FORECAST_HOURS = {"24h": ("SHI_Predicted_24h_Ahead", 24), "7d": ("SHI_Predicted_7d_Ahead", 7 * 24), "30d": ("SHI_Predicted_30d_Ahead", 30 * 24)}


def hours_between(earlier: str | Column, later: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9


def alerts(gnss: DataFrame, insar: DataFrame) -> DataFrame:
    """(bridge_id, timestamp, kind, id, mm) of all rows that reach their alert limit."""
    vertical = gnss.filter("threshold_exceeded = 1").select(KEY, "timestamp", F.lit("gnss").alias("kind"), F.col("fix_id").alias("id"), F.abs("vertical_mm").alias("mm"))
    return vertical.unionByName(insar.filter("threshold_exceeded = 1").select(KEY, "timestamp", F.lit("insar").alias("kind"), F.col("obs_id").alias("id"), F.col("abs_los_disp").alias("mm")))


def all_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return alerts(monitoring.gnss_analysis_frame(read_table(spark, tables, "gnss_positions")), monitoring.insar_analysis_frame(read_table(spark, tables, "insar_series")))


def episodes(hits: DataFrame, gap_days: float = 12) -> DataFrame:
    """Consecutive hits of a bridge as one episode while none comes more than ``gap_days`` after the one before."""
    series = Series(hits, [KEY], ["timestamp", "kind", "id"], ts="timestamp", lookback=1)
    series = series.with_window_columns({"before": series.lag("timestamp")})
    opens = F.col("before").isNull() | (hours_between("before", "timestamp") > 24 * gap_days)
    placed = series.carry_forward({"started": F.when(opens, F.col("timestamp"))}).finish()
    return placed.groupBy(KEY, "started").agg(
        F.max("timestamp").alias("ended"),
        F.count_if(F.col("kind") == "gnss").alias("gnss_hits"),
        F.count_if(F.col("kind") == "insar").alias("insar_hits"),
        F.max("mm").alias("peak_mm"),
    )


def alert_episodes(spark: SparkSession, tables: str, gap_days: float = 12) -> DataFrame:
    """Query: GNSS and InSAR alerts joined into episodes with start, end and peak movement.

    Operators then handle incidents, not single rows.  The default gap is the time
    between two radar acquisitions.
    """
    return episodes(all_alerts(spark, tables), gap_days)


def outages(reports: DataFrame, intervals: dict[str, float] | None = None) -> DataFrame:
    """Stretches of over two usual intervals without a row, from (bridge_id, source, timestamp).

    An outage is open (``resumed`` is null) when the bridge has been silent that long
    before the latest row of any bridge in its source.
    """
    hours = F.create_map(*[F.lit(x) for pair in (intervals or INTERVAL_HOURS).items() for x in pair])[F.col("source")]
    seen = reports.filter("timestamp is not null").select(KEY, "source", "timestamp").distinct()
    series = Series(seen, [KEY, "source"], ["timestamp"], ts="timestamp", lookback=1)
    closed = series.with_window_columns({"last_seen": series.lag("timestamp")}).finish().withColumnRenamed("timestamp", "resumed")
    latest = seen.groupBy("source").agg(F.max("timestamp").alias("latest"))  # one row for each source
    last = seen.groupBy(KEY, "source").agg(F.max("timestamp").alias("last_seen")).join(F.broadcast(latest), "source")
    silent = closed.select(KEY, "source", "last_seen", "resumed", F.col("resumed").alias("until")).unionByName(
        last.select(KEY, "source", "last_seen", F.lit(None).cast("timestamp_ntz").alias("resumed"), F.col("latest").alias("until"))
    )
    length = hours_between("last_seen", "until")
    return silent.filter(length > 2 * hours).select(KEY, "source", "last_seen", "resumed", (length / 24).alias("days"))


def monitoring_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Query: periods in which a bridge's GNSS, InSAR or sensor series went silent, since missing data raise no alert."""
    sources = {"gnss": "gnss_positions", "insar": "insar_series", "sensor": "sensor_readings"}
    gnss, insar, sensor = (read_table(spark, tables, table).select(KEY, F.lit(name).alias("source"), "timestamp") for name, table in sources.items())
    return outages(gnss.unionByName(insar).unionByName(sensor))


def agreement(fixes: DataFrame, hits: DataFrame, within_hours: float = 24) -> DataFrame:
    """Per bridge, how many outliers among ``fixes`` have an alert within ``within_hours``, and the reverse.

    Each event looks for the nearest one of the other kind on both sides in one
    ordered series, so no pair of events is ever formed.
    """
    marks = fixes.filter("anomaly = 1").select(KEY, "timestamp", F.lit(True).alias("outlier"), F.lit("fix").alias("kind"), F.col("fix_id").alias("id"))
    events = marks.unionByName(hits.select(KEY, "timestamp", F.lit(False).alias("outlier"), "kind", "id"))
    outlier_at, alert_at = F.when(F.col("outlier"), F.col("timestamp")), F.when(~F.col("outlier"), F.col("timestamp"))
    series = Series(events, [KEY], ["timestamp", "kind", "id"], ts="timestamp")
    near = series.carry({"outlier_before": outlier_at, "alert_before": alert_at}, {"outlier_after": outlier_at, "alert_after": alert_at}).finish()

    def close(kind: str) -> Column:
        before, after = hours_between(f"{kind}_before", "timestamp"), hours_between("timestamp", f"{kind}_after")
        return F.coalesce(F.least(before, after) <= within_hours, F.lit(False))

    counts = near.groupBy(KEY).agg(
        F.count_if("outlier").alias("outliers"),
        F.count_if(F.col("outlier") & close("alert")).alias("outliers_confirmed"),
        F.count_if(~F.col("outlier")).alias("alerts"),
        F.count_if(~F.col("outlier") & close("outlier")).alias("alerts_caught"),
    )
    n = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("outliers", "outliers_confirmed", "alerts", "alerts_caught")}
    filled = fixes.select(KEY).distinct().join(counts, KEY, "left").select(KEY, *n.values())
    return filled.select(
        KEY, "outliers", "outliers_confirmed", F.try_divide("outliers_confirmed", "outliers").alias("outlier_agreement"),
        "alerts", "alerts_caught", F.try_divide("alerts_caught", "alerts").alias("alert_agreement"),
    )


def outlier_alert_agreement(spark: SparkSession, tables: str, contamination: float = config.CONTAMINATION) -> DataFrame:
    """Query: how often isolation-forest outliers coincide with alerts within a day, to tune ``contamination``."""
    scores, _, _ = outliers.detect(monitoring.aligned_training_frame(spark, tables), contamination=contamination)
    return agreement(scores.select(KEY, "fix_id", "timestamp", "anomaly"), all_alerts(spark, tables))


def fault_ramps(features: DataFrame, baseline_until: str = "2024-04-01 00:00:00", quantile: float = 0.95) -> DataFrame:
    """The first day from which a bridge's rolling vibration mean never falls back to its baseline quantile."""
    early = features.filter(F.col("timestamp") < F.lit(baseline_until).cast("timestamp_ntz"))
    baseline = exact_quantiles(early, [KEY], "vibration_rms_roll3", {"baseline_p95": quantile}).select(KEY, "baseline_p95")
    rows = features.select(KEY, F.to_date("timestamp").alias("day"), "vibration_rms_roll3").join(baseline, KEY, "left")
    above = F.coalesce(F.col("vibration_rms_roll3") - F.col("baseline_p95") > 1e-9, F.lit(False))
    days = rows.groupBy(KEY, "baseline_p95", "day").agg(F.count("*").alias("readings"), F.bool_and(above).alias("above"))
    # a bridge has few days, so what follows is small
    quiet = days.filter(~F.col("above")).groupBy(KEY).agg(F.max("day").alias("last_quiet"))
    later = F.col("last_quiet").isNull() | (F.col("day") > F.col("last_quiet"))
    return days.join(quiet, KEY, "left").groupBy(KEY, "baseline_p95").agg(
        F.min(F.when(later, F.col("day"))).alias("ramp_start"), F.coalesce(F.sum(F.when(later, F.col("readings"))), F.lit(0)).alias("readings_since")
    )


def sensor_fault_ramp(spark: SparkSession, tables: str) -> DataFrame:
    """Query: onset of each bridge's vibration fault ramp, null where there is none."""
    return fault_ramps(monitoring.sensor_features_frame(monitoring.sensor_readings(read_table(spark, tables, "sensor_readings"))))


def forecast_errors(clean: DataFrame, tolerance_hours: float = 12) -> DataFrame:
    """Mean absolute error and bias of each bridge's health forecasts against the index measured nearest to the due time."""
    measured = clean.filter("Structural_Health_Index_SHI is not null").groupBy(KEY, "timestamp").agg(
        F.min_by(F.struct("record_id", "Structural_Health_Index_SHI"), "record_id").alias("first")
    )
    actual = measured.select(KEY, "timestamp", "first.record_id", F.col("first.Structural_Health_Index_SHI").alias("health"))
    forecasts = F.array(*[F.struct(F.lit(name).alias("horizon"), F.col(c).alias("forecast"), F.lit(hours).alias("hours")) for name, (c, hours) in FORECAST_HOURS.items()])
    made = clean.select(KEY, "record_id", "timestamp", F.inline(forecasts)).filter("forecast is not null")
    due = made.select(KEY, "record_id", "horizon", "forecast", F.timestamp_add("HOUR", F.col("hours"), F.col("timestamp")).alias("due"))
    matched = nearest_asof(due, [RightInput(actual, "timestamp", "record_id", {"health": "health", "measured_at": "timestamp"})], [KEY], "due", "record_id")
    error = F.when(F.abs(hours_between("measured_at", "due")) <= tolerance_hours, F.col("forecast") - F.col("health"))
    return matched.withColumn("error", error).groupBy(KEY, "horizon").agg(
        F.count("*").alias("forecasts"), F.count("error").alias("scored"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias")
    )


def health_forecast_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Query: how well the provider's 24-hour, 7-day and 30-day health forecasts came true, per bridge."""
    return forecast_errors(telemetry.clean_records(spark, tables))
