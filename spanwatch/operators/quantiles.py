"""Exact quantiles per group without holding a group's values in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails for a group holding a large share of the rows.
Here the distinct values are cut into ranges that hold about equally many of
them; a running sum over the small table of ranges locates the one holding each
wanted rank, and only the distinct values of those ranges are ranked.  The result is the exact linear-interpolation quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwatch.operators.ranges import RANGE, in_ranges


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Per group of ``keys``: ``n`` and, per name in ``probs``, the quantile of ``value``.

    The quantile at ``p`` interpolates linearly between the values of 0-based
    ranks ``floor(h)`` and ``floor(h) + 1`` with ``h = p * (n - 1)``.  Null
    values are ignored; a group without values gets no row.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    distinct = in_ranges(vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")), [*keys, "_v"])
    stats = distinct.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    per_bucket = distinct.groupBy(*keys, RANGE).agg(F.sum("_c").alias("_bn"))
    run = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_end", F.sum("_bn").over(run)).withColumn("_start", F.col("_end") - F.col("_bn"))

    names = list(probs)
    targets = stats.select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q"),
                        (F.lit(p) * (F.col("_n") - 1)).alias("h"),
                    )
                    for name, p in probs.items()
                ]
            )
        ).alias("_t"),
    ).select(
        *keys,
        F.col("_t.q").alias("_q"),
        F.col("_t.h").alias("_h"),
        F.floor(F.col("_t.h")).cast("long").alias("_r0"),
        F.least(F.floor(F.col("_t.h")).cast("long") + 1, F.col("_n") - 1).alias("_r1"),
    )
    ranks = targets.select(*keys, F.explode(F.array("_r0", "_r1")).alias("_r")).distinct()
    wanted = ranks.join(per_bucket, keys).filter(
        (F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end"))
    ).select(*keys, RANGE, "_r", "_start")
    cand = distinct.join(wanted.select(*keys, RANGE, "_start").distinct(), [*keys, RANGE])
    inside = Window.partitionBy(*keys, RANGE).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_cend", F.col("_start") + F.sum("_c").over(inside))
    cand = cand.withColumn("_cbeg", F.col("_cend") - F.col("_c"))
    at_rank = cand.join(wanted.select(*keys, RANGE, "_r"), [*keys, RANGE]).filter(
        (F.col("_r") >= F.col("_cbeg")) & (F.col("_r") < F.col("_cend"))
    ).select(*keys, "_r", F.col("_v").alias("_rv"))

    v0 = at_rank.withColumnRenamed("_r", "_r0").withColumnRenamed("_rv", "_v0")
    v1 = at_rank.withColumnRenamed("_r", "_r1").withColumnRenamed("_rv", "_v1")
    q = targets.join(v0, [*keys, "_r0"]).join(v1, [*keys, "_r1"])
    frac = F.col("_h") - F.col("_r0")
    q = q.withColumn("_val", F.when(frac == 0, F.col("_v0")).otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))))
    wide = q.groupBy(*keys).pivot("_q", names).agg(F.first("_val"))
    return stats.select(*keys, "_n").join(wide, keys).withColumnRenamed("_n", "n").select(*keys, "n", *names)
