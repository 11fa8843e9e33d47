"""How fast bridges move, and when they will reach their alert limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.plans import monitoring
from spanwatch.sources.tables import read_table

KEY = "bridge_id"
#: Rates and levels below this size, in mm, are rounding errors.
NOTHING_MM = 1e-9


def monthly_trends(movements: DataFrame) -> DataFrame:
    """A line through the monthly medians of (bridge_id, source, timestamp, mm, limit_mm).

    The median keeps single jumps out of the trend.  A bridge needs values in two
    calendar months; missing ones are skipped.  ``months_to_limit`` counts from the
    last month with values and is null for a bridge that stands still.
    """
    number = F.year("timestamp") * 12 + F.month("timestamp")
    medians = movements.filter("mm is not null").groupBy(KEY, "source", "limit_mm", number.alias("month")).agg(F.median("mm").alias("mm"))
    lines = medians.groupBy(KEY, "source", "limit_mm").agg(
        F.count("*").alias("months"),
        F.regr_slope("mm", "month").alias("slope"),
        (F.max("month") - F.avg("month")).alias("since_middle"),
        F.avg("mm").alias("middle"),
    )

    def cleaned(value: Column) -> Column:
        return F.when(F.abs(value) < NOTHING_MM, 0.0).otherwise(value)

    placed = lines.filter("months >= 2").select(
        KEY, "source", "months", "slope", "limit_mm", cleaned(12 * F.col("slope")).alias("mm_per_year"), cleaned(F.col("middle") + F.col("slope") * F.col("since_middle")).alias("level_mm")
    )
    ahead = (F.signum("slope") * F.col("limit_mm") - F.col("level_mm")) / F.col("slope")
    left = F.when(F.abs("level_mm") >= F.col("limit_mm"), 0.0).when(F.col("mm_per_year") != 0, ahead)
    return placed.select(KEY, "source", "months", "mm_per_year", "level_mm", left.alias("months_to_limit"))


def movement_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Query: yearly movement of each bridge by GNSS and by InSAR, and the months left until its alert limit.

    Repairs can then be planned before the first alert.
    """
    gnss = monitoring.gnss_analysis_frame(read_table(spark, tables, "gnss_positions"))
    insar = monitoring.insar_analysis_frame(read_table(spark, tables, "insar_series"))
    vertical = gnss.select(KEY, F.lit("gnss").alias("source"), "timestamp", F.col("vertical_mm").alias("mm"), F.lit(float(config.GNSS_VERTICAL_ALERT_MM)).alias("limit_mm"))
    sight = insar.select(KEY, F.lit("insar").alias("source"), "timestamp", F.col("los_disp_norm").alias("mm"), F.lit(float(config.INSAR_ALERT_MM)).alias("limit_mm"))
    return monthly_trends(vertical.unionByName(sight))
