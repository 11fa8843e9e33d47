"""Jobs over the wide telemetry feed: ingest, labels, features, derived views and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.functions.columns import cyclic, parse_event_time, weekday_monday0
from spanwatch.operators.ewma import ewma
from spanwatch.operators.quantiles import exact_quantiles
from spanwatch.operators.series import POS, Series, forward_fill, time_bucket, with_positions
from spanwatch.sources.sinks import read_partitioned, write_partitions, write_table
from spanwatch.sources.tables import read_table
from spanwatch.sources.telemetry import CLEAN_COLUMNS, CORE_SIGNALS, split_telemetry, typed_feed
from spanwatch.workspace import materialize, output_path

KEY = "bridge_id"
ORDER = ["timestamp", "record_id"]
ID_COLS = ["record_id", "bridge_id", "timestamp"]


def clean_records(spark: SparkSession, tables: str) -> DataFrame:
    """Clean telemetry records read from ``<tables>/telemetry.parquet``."""
    return split_telemetry(read_table(spark, tables, "telemetry"))[0]


def telemetry_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the clean telemetry table and the quarantine of unusable rows, in one pass.

    Repeated record ids are copies, so the feed is de-duplicated once and
    written as one table partitioned by ``status``: ``status=clean`` holds the
    clean records (Timestamp replaced by the parsed ``timestamp``),
    ``status=quarantine`` the unusable rows with their reason (the raw time
    text is kept as ``timestamp_text``).  The table is
    replaced on every run; the clean part is returned.
    """
    typed = typed_feed(read_table(spark, tables, "telemetry")).dropDuplicates(["record_id"])
    status = F.when(F.col("_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    path = output_path(spark, "telemetry_ingest", out_dir)
    typed.withColumn("status", status).withColumnsRenamed({"_reason": "reason", "_ts_text": "timestamp_text"}).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("status").parquet(path)
    clean = spark.read.parquet(f"{path}/status=clean")
    return clean.select(*[c for c in CLEAN_COLUMNS if c in clean.columns])


# ---------------------------------------------------------------- labels and features


def rule_label(
    available: list[str] | None = None,
    anomaly_cut: float = config.ANOMALY_SCORE_CUT,
    failure_cut: float = config.FAILURE_PROBABILITY_CUT,
) -> Column:
    """1 when an alert is raised, the provider score or failure probability is high, or flood and wind coincide.

    A null input counts as 0; so does an input column the feed lacks, when
    ``available`` lists the feed's columns.
    """

    def v(c: str) -> Column:
        if available is not None and c not in available:
            return F.lit(0.0)
        return F.coalesce(F.col(c), F.lit(0.0))

    hit = (
        (v("Maintenance_Alert") > 0)
        | (v("Anomaly_Detection_Score") >= F.lit(anomaly_cut))
        | (v("Probability_of_Failure_PoF") >= F.lit(failure_cut))
        | ((v("Flood_Event_Flag") > 0) & (v("High_Winds_Storms") > 0))
    )
    return hit.cast("int")


def labelled(clean: DataFrame) -> DataFrame:
    """Clean records with the rule label."""
    return clean.withColumn("label", rule_label(clean.columns))


def telemetry_rule_label(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the rule label of every clean record."""
    return labelled(clean_records(spark, tables)).select(*ID_COLS, "label")


def calendar_columns(ts: str = "timestamp") -> dict[str, Column]:
    """Hour, Monday-0 weekday, month, day of year and their cyclic encodings."""
    hour = F.hour(ts)
    doy = F.dayofyear(ts)
    hs, hc = cyclic(hour, 24)
    ds, dc = cyclic(doy, 365)
    return {
        "hour": hour,
        "dayofweek": weekday_monday0(ts),
        "month": F.month(ts),
        "dayofyear": doy,
        "hour_sin": hs,
        "hour_cos": hc,
        "day_sin": ds,
        "day_cos": dc,
    }


def interaction_columns(available: list[str]) -> dict[str, Column]:
    """Interaction features, each only when its inputs exist."""
    out = {}
    if {"Deflection_mm", "Displacement_mm"} <= set(available):
        out["deflection_displacement_ratio"] = F.col("Deflection_mm") / (
            F.abs(F.col("Displacement_mm")) + F.lit(config.RATIO_EPS)
        )
    if {"Vibration_ms2", "Strain_microstrain"} <= set(available):
        out["vibration_strain_coupling"] = F.col("Vibration_ms2") * F.col("Strain_microstrain")
    if {"Probability_of_Failure_PoF", "Structural_Health_Index_SHI"} <= set(available):
        out["failure_health_gap"] = F.col("Probability_of_Failure_PoF") - F.col("Structural_Health_Index_SHI")
    return out


def telemetry_calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Query: calendar and cyclic time features of every clean record."""
    clean = clean_records(spark, tables)
    return clean.select(*ID_COLS, *[e.alias(n) for n, e in calendar_columns().items()])


def telemetry_interaction_features(spark: SparkSession, tables: str) -> DataFrame:
    """Query: interaction features of every clean record."""
    clean = clean_records(spark, tables)
    return clean.select(*ID_COLS, *[e.alias(n) for n, e in interaction_columns(clean.columns).items()])


def telemetry_registry_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Query: every clean record with its registry attributes, as stored."""
    clean = clean_records(spark, tables)
    registry = read_table(spark, tables, "bridge_registry").select(
        KEY, "bridge_name", "lat", "lon", "city", "region"
    )
    return clean.select(*ID_COLS).join(registry, KEY, "left").select(
        *ID_COLS, "bridge_name", "lat", "lon", "city", "region"
    )


def round_robin_assignment(
    spark: SparkSession, tables: str, id_prefix: int = 8, bucket_seconds: int = 60
) -> DataFrame:
    """Query: hand clean records to registry bridges in turn, in fleet-wide time order.

    Records are numbered by (timestamp, record_id) across the fleet and
    registry bridges by bridge_id; record ``i`` goes to bridge ``i mod N``.
    Both numberings run through ordered buckets (minutes of event time, id
    prefixes of ``id_prefix`` characters): the bucket tables are small and
    each bucket's rows are ranked by their own task.
    """
    clean = clean_records(spark, tables).select("record_id", "timestamp")
    numbered = with_positions(clean, [], ORDER, time_bucket("timestamp", bucket_seconds))
    registry = read_table(spark, tables, "bridge_registry").select(KEY, "bridge_name")
    reg = with_positions(registry, [], [KEY], F.substring(KEY, 1, id_prefix)).withColumnRenamed(POS, "_bridge_no")
    n = registry.count()
    if n == 0:
        return numbered.select(
            "record_id", "timestamp", F.lit(None).cast("string").alias("assigned_bridge_id"),
            F.lit(None).cast("string").alias("bridge_name"),
        )
    assigned = numbered.withColumn("_bridge_no", F.pmod(F.col(POS), F.lit(n)))
    return assigned.join(reg, "_bridge_no").select(
        "record_id", "timestamp", F.col(KEY).alias("assigned_bridge_id"), "bridge_name"
    )


# ---------------------------------------------------------------- per-bridge series


def telemetry_series(clean: DataFrame, lookback: int = 0) -> Series:
    """Clean records as a keyed series in bridge order (event time, then record id)."""
    return Series(clean, [KEY], ORDER, ts="timestamp", lookback=lookback)


def carried_movement(clean: DataFrame) -> DataFrame:
    """Displacement, settlement, deflection and ``Deflection + 0.3*Tilt`` of each record, carried over gaps (0 before any)."""
    tilted = (F.col("Deflection_mm") + F.lit(0.3) * F.col("Tilt_deg")).alias("_s")
    s = telemetry_series(clean.select(*ID_COLS, "Displacement_mm", "Soil_Settlement_mm", "Deflection_mm", tilted))
    names = {"_disp": "Displacement_mm", "_settle": "Soil_Settlement_mm", "_defl": "Deflection_mm", "_los": "_s"}
    return forward_fill(s, names, default=0.0).finish().select(*ID_COLS, *names)


def gnss_view(moved: DataFrame) -> DataFrame:
    """GNSS-like positions from carried displacement, settlement and deflection."""
    return moved.select(
        *ID_COLS,
        (F.lit(1000.0) + F.col("_disp") / F.lit(1000.0)).alias("x"),
        (F.lit(2000.0) + F.col("_settle") / F.lit(1000.0)).alias("y"),
        (F.lit(50.0) - F.col("_defl") / F.lit(1000.0)).alias("z"),
    )


def los_view(moved: DataFrame) -> DataFrame:
    """Line-of-sight displacement from carried deflection and tilt."""
    return moved.select(*ID_COLS, F.col("_los").alias("los_displacement"))


SENSOR_PANEL = ["Strain_microstrain", "Deflection_mm", "Vibration_ms2", "Tilt_deg", "Temperature_C", "Humidity_percent"]


def derive_sensor_view(clean: DataFrame) -> DataFrame:
    """The sensor panel channels of each clean record."""
    return clean.select(*ID_COLS, *[c for c in SENSOR_PANEL if c in clean.columns])


def derived_gnss_view(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the GNSS-like view of every bridge."""
    return gnss_view(carried_movement(clean_records(spark, tables)))


def derived_los_view(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the line-of-sight view of every bridge."""
    return los_view(carried_movement(clean_records(spark, tables)))


def derived_sensor_view(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the sensor panel view of every bridge."""
    return derive_sensor_view(clean_records(spark, tables))


def signal_ewma(spark: SparkSession, tables: str, span: int = 12) -> DataFrame:
    """Query: span-12 exponentially weighted means of the core signals per bridge."""
    clean = clean_records(spark, tables).select(*ID_COLS, *CORE_SIGNALS)
    s = telemetry_series(clean)
    suffix = f"_ewm_{span}"
    out = ewma(s, CORE_SIGNALS, span=span, suffix=suffix, carry=["record_id", "timestamp"])
    return out.select(*ID_COLS, *[f"{c}{suffix}" for c in CORE_SIGNALS])


def history_features(clean: DataFrame, signals: list[str] | None = None, span: int = 12) -> DataFrame:
    """Per-bridge history features of the core signals, in bridge order.

    For each signal ``c``: ``c_diff_1`` (change from the previous record, null
    on a bridge's first), ``c_roll_mean_6`` (mean of the non-null values of
    this and up to five previous records), ``c_roll_std_12`` (sample deviation
    over this and up to eleven previous records, null with fewer than two
    values) and ``c_ewm_12`` (the span-12 weighted mean that skips nulls);
    plus ``bridge_age_index``, the record's 0-based position in its bridge.
    """
    signals = [c for c in (signals or CORE_SIGNALS) if c in clean.columns]
    s = telemetry_series(clean.select(*ID_COLS, *signals), lookback=11)
    cols = {"bridge_age_index": F.col(POS)}
    for c in signals:
        cols[f"{c}_diff_1"] = F.col(c) - s.lag(c)
        cols[f"{c}_roll_mean_6"] = F.avg(c).over(s.rows(5))
        cols[f"{c}_roll_std_12"] = F.stddev_samp(c).over(s.rows(11))
    windowed = s.with_window_columns(cols)
    smooth = ewma(s, signals, span=span, suffix=f"_ewm_{span}", carry=["record_id"])
    out = windowed.finish().join(smooth.drop(KEY), "record_id")
    order = [f"{c}_{k}" for c in signals for k in ("diff_1", "roll_mean_6", "roll_std_12", f"ewm_{span}")]
    return out.select(*ID_COLS, "bridge_age_index", *order)


def telemetry_history_features(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the per-bridge history features of every clean record."""
    return history_features(clean_records(spark, tables))


def stride_sample(clean: DataFrame, max_frames: int = 72) -> DataFrame:
    """Up to ``max_frames`` evenly strided records per bridge with their normalised deflection."""
    s = telemetry_series(clean.select(*ID_COLS, "Deflection_mm"))
    counts = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("_N"))
    n = F.least(F.col("_N"), F.lit(max_frames))
    step = F.greatest(F.lit(1), F.floor(F.col("_N") / n)).cast("long")
    rows = s.df.join(counts, KEY).withColumn("_step", step).withColumn("_n", n)
    kept = rows.filter((F.pmod(F.col(POS), F.col("_step")) == 0) & (F.col(POS) < F.col("_n") * F.col("_step")))
    kept = kept.select(
        *ID_COLS,
        (F.col(POS) / F.col("_step")).cast("int").alias("sample_index"),
        F.coalesce(F.col("Deflection_mm"), F.lit(0.0)).alias("_v"),
    )
    w = Window.partitionBy(KEY)
    norm = (F.col("_v") - F.min("_v").over(w)) / (F.max("_v").over(w) - F.min("_v").over(w) + F.lit(config.MINMAX_EPS))
    return kept.select(KEY, "record_id", "timestamp", "sample_index", norm.alias("magnitude_norm"))


def stride_sample_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the strided radar-frame sources of every bridge."""
    return stride_sample(clean_records(spark, tables))


def bridge_view_export(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the source, GNSS-like, line-of-sight and sensor views partitioned by bridge.

    Each view replaces only the partitions of the bridges it holds.  Rows are
    range-partitioned by (bridge, time) before the writes, so a bridge with many
    rows is written by several tasks and each task writes few bridge folders.
    The views share two stored layouts: records, and movements carried over gaps.
    The returned table counts the rows written per bridge and view.
    """
    clean = materialize(clean_records(spark, tables))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records, moved = (materialize(df.repartitionByRange(parts, KEY, "timestamp")) for df in (clean, materialize(carried_movement(clean))))
    views = {"source": records, "gnss": gnss_view(moved), "los": los_view(moved), "sensor": derive_sensor_view(records)}
    bridges = materialize(clean.select(KEY).distinct())
    counts = None
    for name, view in views.items():
        path = output_path(spark, f"bridge_views/{name}", out_dir)
        write_partitions(view, path, [KEY])
        written = read_partitioned(spark, path, view.schema, [KEY]).join(bridges, KEY, "left_semi")
        c = written.groupBy(KEY).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        counts = c if counts is None else counts.join(c, KEY, "full")
    return counts.select(
        KEY,
        *[F.coalesce(F.col(f"{n}_rows"), F.lit(0)).alias(a) for n, a in (
            ("source", "source_rows"), ("gnss", "gnss_rows"), ("los", "los_rows"), ("sensor", "sensor_rows")
        )],
    )


# ---------------------------------------------------------------- data quality and reference values


def quality_report(raw: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per bridge_id (null is a group): rows, repeats, unusable times, late arrivals and missing signals."""
    per_bridge_rows = raw.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    ts = parse_event_time("Timestamp")
    nulls = sum(
        (F.col(c).isNull() | F.isnan(F.col(c))).cast("long") for c in CORE_SIGNALS if c in raw.columns
    )
    records = raw.select(
        "record_id",
        KEY,
        ts.alias("_ts"),
        "received_at",
        nulls.alias("_nulls"),
    ).dropDuplicates([KEY, "record_id"])
    late = F.col("_ts").isNotNull() & (
        F.col("received_at") > F.col("_ts") + F.expr(f"INTERVAL {int(late_hours * 3600)} SECONDS")
    )
    per_record = records.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_ts").isNull()).alias("bad_time_records"),
        F.count_if(late).alias("late_records"),
        F.sum("_nulls").alias("null_signal_values"),
    )
    return per_bridge_rows.join(per_record, per_bridge_rows[KEY].eqNullSafe(per_record[KEY])).select(
        per_bridge_rows[KEY],
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "bad_time_records",
        "late_records",
        F.col("null_signal_values").cast("long").alias("null_signal_values"),
    )


def telemetry_quality_report(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the per-bridge data-quality report of the raw feed."""
    report = quality_report(read_table(spark, tables, "telemetry"))
    return write_table(report, output_path(spark, "telemetry_quality", out_dir))


def input_columns(clean: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric and text columns that describe a record (not its identity or times)."""
    skip = {"record_id", "bridge_id", "timestamp", "received_at", "Timestamp"}
    numeric = [n for n, t in clean.dtypes if n not in skip and t in ("double", "float", "int", "bigint")]
    text = [n for n, t in clean.dtypes if n not in skip and t == "string"]
    return numeric, text


def reference_values(frame: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Median of each numeric column and most frequent value (smallest on a tie) of each text column.

    Both run as distributed aggregations: the median through exact bucketed
    ranking, the mode through per-value counts that combine map-side.
    """
    parts = []
    if numeric:
        long_num = frame.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in numeric])).alias("_e")
        ).select("_e.feature", "_e.v")
        med = exact_quantiles(long_num, ["feature"], "v", {"median": 0.5})
        names = frame.sparkSession.createDataFrame([(c,) for c in numeric], "feature string")
        parts.append(
            names.join(med, "feature", "left").select(
                "feature", F.col("median").alias("numeric_value"), F.lit(None).cast("string").alias("text_value")
            )
        )
    if text:
        long_txt = frame.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in text])).alias("_e")
        ).select("_e.feature", "_e.v").filter(F.col("v").isNotNull())
        counts = long_txt.groupBy("feature", "v").agg(F.count(F.lit(1)).alias("_c"))
        mode = counts.groupBy("feature").agg(F.min_by("v", F.struct(-F.col("_c"), F.col("v"))).alias("text_value"))
        names = frame.sparkSession.createDataFrame([(c,) for c in text], "feature string")
        parts.append(
            names.join(mode, "feature", "left").select(
                "feature", F.lit(None).cast("double").alias("numeric_value"), "text_value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_reference_values(spark: SparkSession, tables: str) -> DataFrame:
    """Query: the reference value of every telemetry input column over all clean records."""
    clean = clean_records(spark, tables)
    numeric, text = input_columns(clean)
    return reference_values(clean, numeric, text)


def approx_signal_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Query: approximate 5th, 50th and 95th percentiles of each core signal per bridge.

    ``percentile_approx`` keeps a fixed-size sketch per group that merges
    map-side, so a huge bridge costs no more memory than a small one.
    """
    clean = clean_records(spark, tables)
    long = clean.select(
        KEY,
        F.explode(F.array(*[F.struct(F.lit(c).alias("signal"), F.col(c).alias("v")) for c in CORE_SIGNALS])).alias("_e"),
    ).select(KEY, "_e.signal", "_e.v").filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy)
    return long.groupBy(KEY, "signal").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        KEY, "signal", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def approx_distinct_locations(spark: SparkSession, tables: str, rsd: float = 0.05) -> DataFrame:
    """Query: HyperLogLog estimate of distinct vibration-anomaly locations per bridge (null read as Deck)."""
    clean = clean_records(spark, tables)
    loc = F.coalesce(F.col("Vibration_Anomaly_Location"), F.lit("Deck"))
    return clean.groupBy(KEY).agg(F.approx_count_distinct(loc, rsd).alias("approx_zones"))


def approx_reference_medians(spark: SparkSession, tables: str, accuracy: int = 100000) -> DataFrame:
    """Query: approximate median of every numeric telemetry column over the fleet."""
    clean = clean_records(spark, tables)
    numeric = [n for n, t in clean.dtypes if t == "double"]
    long = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in numeric])).alias("_e")
    ).select("_e.feature", "_e.v")
    stats = long.groupBy("feature").agg(
        F.count("v").alias("n"), F.percentile_approx("v", 0.5, accuracy).alias("approx_median")
    )
    names = spark.createDataFrame([(c,) for c in numeric], "feature string")
    return names.join(stats, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "approx_median"
    )


def hotspot_zones(clean: DataFrame) -> DataFrame:
    """Distinct vibration-anomaly locations per bridge, a null read as Deck, compared exactly."""
    loc = F.coalesce(F.col("Vibration_Anomaly_Location"), F.lit("Deck"))
    return clean.select(KEY, loc.alias("_loc")).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("hotspot_zones"))


def hotspot_zone_count(spark: SparkSession, tables: str) -> DataFrame:
    """Query: distinct vibration-anomaly locations per bridge."""
    return hotspot_zones(clean_records(spark, tables))

