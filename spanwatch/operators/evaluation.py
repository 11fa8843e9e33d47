"""Scoring metrics, threshold choice and the stratified split as DataFrame plans.

Metrics over distinct score values need running sums in score order over the
whole table.  A window without a partition would run in one task, so the
running sums go through ranges of scores that hold about equally many distinct
scores: totals (one row per range) give each range's offset and the ranking
happens inside each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwatch import config
from spanwatch.operators.ranges import RANGE, in_ranges
from spanwatch.operators.series import with_positions


def score_curve(df: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    """One row per distinct score ``s`` with counts at ``s`` and at or above it.

    Columns: s, pos_at, neg_at, tp (positives with score >= s), predicted
    (records with score >= s).
    """
    at = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("long")).alias("pos_at"),
        F.count(F.lit(1)).alias("n_at"),
    ).withColumn("neg_at", F.col("n_at") - F.col("pos_at"))
    at = in_ranges(at, [F.col("s").desc()])
    totals = at.groupBy(RANGE).agg(F.sum("pos_at").alias("_bp"), F.sum("n_at").alias("_bn"))
    above = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        RANGE,
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_pr0"),
    )
    inside = Window.partitionBy(RANGE).orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        at.join(totals, RANGE)
        .select(
            "s",
            "pos_at",
            "neg_at",
            (F.col("_tp0") + F.sum("pos_at").over(inside)).alias("tp"),
            (F.col("_pr0") + F.sum("n_at").over(inside)).alias("predicted"),
        )
    )


def best_f1_threshold(df: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    """The distinct score with the best F1 (lowest on a tie); 0.5 and zeros without positives."""
    curve = score_curve(df, score, label)
    positives = df.agg(F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0))).scalar()
    precision = F.col("tp") / F.col("predicted")
    recall = F.col("tp") / positives
    c = curve.filter(positives > 0).select(
        "s",
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(config.F1_EPS)),
    )
    best = c.agg(F.max_by(F.struct("s", "precision", "recall", "f1"), F.struct(F.col("f1"), -F.col("s"))).alias("b"))
    return best.select(
        F.coalesce(F.col("b.s"), F.lit(0.5)).alias("threshold"),
        F.coalesce(F.col("b.precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.col("b.recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(F.col("b.f1"), F.lit(0.0)).alias("f1"),
    )


def average_precision(df: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    """Step-sum average precision over distinct scores; null without positives."""
    curve = score_curve(df, score, label)
    total = df.agg(F.sum(F.col(label).cast("long"))).scalar()
    ap = curve.agg(F.sum(F.col("pos_at") * (F.col("tp") / F.col("predicted"))).alias("num"))
    return ap.select(F.when(total > 0, F.col("num") / total).alias("average_precision"))


def roc_auc(df: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    """Share of positive-negative pairs ranked right, ties counting half; null with one class."""
    curve = score_curve(df, score, label)
    pos = df.agg(F.sum(F.col(label).cast("long"))).scalar()
    neg = df.agg(F.sum(1 - F.col(label).cast("long"))).scalar()
    neg_below = neg - (F.col("predicted") - F.col("tp"))
    wins = F.col("pos_at") * (neg_below.cast("double") + F.lit(0.5) * F.col("neg_at"))
    return curve.agg(F.sum(wins).alias("w")).select(
        F.when((pos > 0) & (neg > 0), F.col("w") / (pos * neg).cast("double")).alias("roc_auc")
    )


def classification_metrics(df: DataFrame, flag: str = "anomaly", label: str = "label") -> DataFrame:
    """Confusion counts, precision, recall, F1 (0 on a zero denominator) and positive rate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(flag) == 1).alias("predicted_positives"),
        F.count_if((F.col(flag) == 1) & (F.col(label) == 1)).alias("true_positives"),
    )
    p = F.coalesce(F.try_divide(F.col("true_positives"), F.col("predicted_positives")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("true_positives"), F.col("positives")), F.lit(0.0))
    return agg.select(
        "rows",
        "positives",
        "predicted_positives",
        "true_positives",
        p.alias("precision"),
        r.alias("recall"),
    ).select(
        "*",
        F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)).alias("f1"),
        F.try_divide(F.col("positives").cast("double"), F.col("rows")).alias("positive_rate"),
    )


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per label value present: records and the balancing weight ``n / (k * n_label)``."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("records"))
    n = counts.agg(F.sum("records")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select("label", "records", (n / (k * F.col("records"))).cast("double").alias("weight"))


def stratified_split(
    df: DataFrame,
    id_col: str = "record_id",
    label: str = "label",
    test: float = 0.15,
    validation: float = 0.15,
    seed: int = config.SEED,
) -> DataFrame:
    """Add ``split``: per label class, ``round(test*n)`` test rows, ``round(validation*n)`` validation rows.

    Rows are ranked inside their class by a seeded hash of the id, so the same
    input always gives the same split.  The rank uses hash buckets, so a class
    holding most rows is still ranked by many tasks.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = with_positions(
        df.withColumn("_h", h), [label], [F.col("_h"), F.col(id_col)], F.shiftright(F.col("_h"), 44)
    )
    n = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("_cn"))
    n_test = F.round(F.col("_cn") * F.lit(test)).cast("long")
    n_val = F.round(F.col("_cn") * F.lit(validation)).cast("long")
    split = (
        F.when(F.col("_pos") < n_test, F.lit("test"))
        .when(F.col("_pos") < n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.join(n, label).withColumn("split", split).drop("_h", "_pos", "_cn")
