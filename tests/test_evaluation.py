"""Threshold, precision-recall and ROC metrics, class weights and the stratified split."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spanwatch.operators import evaluation
from spanwatch.plans import reports
from tests.conftest import tables_dir


def test_worked_example(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)], "label int, p double")
    t = evaluation.best_f1_threshold(df).first()
    assert t.threshold == 0.7
    assert math.isclose(evaluation.average_precision(df).first()[0], 5 / 6)
    assert math.isclose(evaluation.roc_auc(df).first()[0], 0.75)


def test_no_positives_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.9), (0, 0.2)], "label int, p double")
    t = evaluation.best_f1_threshold(df).first()
    assert (t.threshold, t.precision, t.recall, t.f1) == (0.5, 0.0, 0.0, 0.0)
    assert evaluation.average_precision(df).first()[0] is None
    assert evaluation.roc_auc(df).first()[0] is None


def test_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, p double")
    assert math.isclose(evaluation.roc_auc(df).first()[0], (1 + 1 + 1 + 0.5) / 4)


def test_split_laws(spark):
    folder = tables_dir("odd")
    split = reports.stratified_split(spark, folder)
    again = reports.stratified_split(spark, folder)
    assert sorted(split.collect()) == sorted(again.collect())
    counts = split.groupBy("label", "split").count().collect()
    per = {}
    for r in counts:
        per.setdefault(r.label, {})[r.split] = r["count"]
    for label, c in per.items():
        n = sum(c.values())
        for part in ("test", "validation"):
            assert abs(c.get(part, 0) - 0.15 * n) <= 1, (label, c)
    assert split.select("record_id").distinct().count() == split.count()


def test_class_weights_balance(spark):
    w = reports.class_balance_weights(spark, tables_dir("odd")).collect()
    total = sum(r.records for r in w)
    for r in w:
        assert math.isclose(r.weight * r.records, total / len(w))


def test_approximations_within_bounds(spark):
    from spanwatch.plans import telemetry

    folder = tables_dir("sf0.01")
    approx = {r.bridge_id: r.approx_zones for r in telemetry.approx_distinct_locations(spark, folder).collect()}
    exact = {r.bridge_id: r.hotspot_zones for r in telemetry.hotspot_zone_count(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, 0.15 * v)
    clean = telemetry.clean_records(spark, folder)
    q = telemetry.approx_signal_quantiles(spark, folder).filter(F.col("signal") == "Deflection_mm").collect()
    for r in q[:5]:
        vals = sorted(x[0] for x in clean.filter((F.col("bridge_id") == r.bridge_id) & F.col("Deflection_mm").isNotNull()).select("Deflection_mm").collect())
        n = len(vals)
        for p, got in ((5, r.p05), (50, r.p50), (95, r.p95)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1
