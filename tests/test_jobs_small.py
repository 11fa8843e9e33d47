"""Merge, streaming and the outlier forest on small rows built by the tests."""

from __future__ import annotations

import re
import tempfile
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from spanwatch.operators import isolation_forest
from spanwatch.plans import merge, telemetry
from tests.conftest import tables_dir

T0 = datetime(2024, 3, 1)


def test_merge_is_an_idempotent_upsert(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/table"
    target = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "record_id long, value string")
    merge.create_table(target, path, buckets=4)
    batch = spark.createDataFrame([(5, "new5"), (7, "new7"), (30, "v30"), (30, "v30")], "record_id long, value string")
    once = sorted(merge.merge(spark, path, batch, buckets=4).drop(merge.BUCKET).collect())
    twice = sorted(merge.merge(spark, path, batch, buckets=4).drop(merge.BUCKET).collect())
    assert once == twice
    got = {r.record_id: r.value for r in once}
    assert len(got) == 21 and got[5] == "new5" and got[7] == "new7" and got[30] == "v30" and got[4] == "v4"


def _feed_rows(first_id: int, n: int, start: datetime):
    # Made-up telemetry-like rows for the stream test: id, bridge, event text, arrival and one signal.
    rows = []
    for i in range(n):
        t = start + timedelta(hours=i)
        rows.append((first_id + i, "BRG-T", t.strftime("%Y-%m-%d %H:%M:%S"), t + timedelta(minutes=5), float(i), 0.9 if i % 4 == 0 else 0.1))
    return rows


SCHEMA = "record_id long, bridge_id string, Timestamp string, received_at timestamp_ntz, Deflection_mm double, Anomaly_Detection_Score double"


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(0)
    rows = [("a", i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(300, 2)))]
    rows += [("a", 1000, 9.0, 9.0), ("a", 1001, -8.0, 10.0)]
    df = spark.createDataFrame(rows, "k string, id long, f1 double, f2 double")
    forest = isolation_forest.fit(df, ["k"], ["f1", "f2"], "id", n_trees=50)
    scored = isolation_forest.score(df, forest, ["k"], ["f1", "f2"], "id", chunk_rows=64)
    top = [r.id for r in scored.orderBy(F.desc("raw_score")).limit(2).collect()]
    assert set(top) == {1000, 1001}
    again = isolation_forest.score(df, forest, ["k"], ["f1", "f2"], "id", chunk_rows=1000)
    a = {r.id: r.raw_score for r in scored.collect()}
    b = {r.id: r.raw_score for r in again.collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)
    assert all(0 < v <= 1 for v in a.values())


def test_isolation_forest_never_broadcasts_the_drawn_positions(spark):
    df = spark.range(900).select((F.col("id") % 3).cast("string").alias("k"), "id", F.sin("id").alias("f1"), F.cos("id").alias("f2"))
    forest = isolation_forest.fit(df, ["k"], ["f1", "f2"], "id", n_trees=5)
    assert {r.psi for r in forest.collect()} == {256}
    joins = re.findall(r"(\w+Join) \[k#\d+, _pos#\d+L", forest._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {"SortMergeJoin"}


def test_full_run_flags_null_the_skipped_halves(spark):
    from spanwatch.plans import runs
    from tests.conftest import tables_dir

    row = runs.full_monitoring_run(spark, tables_dir("sf0.001"), skip_monitoring=True, skip_fleet=True).collect()
    assert len(row) == 1 and all(v is None for v in row[0].asDict().values())
    assert list(row[0].asDict()) == [n for n, _ in runs.MONITORING_COLUMNS + runs.FLEET_COLUMNS]


def test_exported_views_share_one_ordered_series(spark, out_dir, monkeypatch):
    ordered, plain = [], telemetry.telemetry_series
    monkeypatch.setattr(telemetry, "telemetry_series", lambda *a, **k: ordered.append(a) or plain(*a, **k))
    rows = telemetry.bridge_view_export(spark, tables_dir("sf0.001"), out_dir).collect()
    assert len(ordered) == 1
    assert rows and all(r.source_rows == r.gnss_rows == r.los_rows == r.sensor_rows > 0 for r in rows)
