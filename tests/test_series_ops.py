"""Keyed series operators on hand-made rows and against pandas, across chunk edges and a hot key."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from spanwatch.operators.asof import RightInput, nearest_asof
from spanwatch.operators.quantiles import exact_quantiles
from spanwatch.operators.series import Series, forward_fill, interpolate_linear

T0 = datetime(2024, 1, 1)


def ts(i: float) -> datetime:
    return T0 + timedelta(days=i)


def test_interpolation_example(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([("a", i, ts(i), v) for i, v in enumerate(vals)], "k string, id long, t timestamp_ntz, v double")
    out = interpolate_linear(Series(df, ["k"], ["t", "id"], ts="t"), ["v"]).finish().orderBy("id")
    assert [r.v for r in out.collect()] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_interpolation_matches_pandas_with_hot_key(spark):
    rng = np.random.default_rng(1)
    rows = []
    for key, n in (("hot", 400), ("b", 50), ("c", 3), ("nulls", 5)):
        for i in range(n):
            v = None if (key == "nulls" or rng.random() < 0.4) else float(rng.normal())
            rows.append((key, i, ts(i / 24), v))
    df = spark.createDataFrame(rows, "k string, id long, t timestamp_ntz, v double")
    got = interpolate_linear(Series(df, ["k"], ["t", "id"], ts="t"), ["v"]).finish().toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "id", "t", "v"])
    for key, g in pdf.groupby("k"):
        want = g.sort_values("id")["v"].astype(float).interpolate(limit_direction="both").to_numpy()
        have = got[got.k == key].sort_values("id")["v"].to_numpy(dtype=float)
        assert np.allclose(want, have, equal_nan=True), key


def test_forward_fill_and_rolling_across_chunks(spark):
    rows = [("a", i, ts(i / 24), None if i % 3 else float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp_ntz, v double")
    s = Series(df, ["k"], ["t", "id"], ts="t", lookback=5)
    s = forward_fill(s, {"ff": "v"}, default=0.0)
    from pyspark.sql import functions as F

    out = s.with_window_columns({"m": F.avg("ff").over(s.rows(5))}).finish().orderBy("id").toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "id", "t", "v"])
    ff = pdf["v"].ffill().fillna(0.0)
    assert np.allclose(out["ff"], ff)
    assert np.allclose(out["m"], ff.rolling(6, min_periods=1).mean())


def test_asof_ties_and_duplicates(spark):
    left = spark.createDataFrame([("a", 100 + i, ts(t)) for i, t in enumerate([-1, 0, 4, 5, 6, 10, 11])], "k string, lid long, t timestamp_ntz")
    right = spark.createDataFrame([("a", i, ts(t), float(v)) for i, (t, v) in enumerate(zip([0, 0, 10, 10], [1, 2, 3, 4]))], "k string, rid long, t timestamp_ntz, v double")
    out = nearest_asof(left, [RightInput(right, "t", "rid", {"v": "v"})], ["k"], "t", "lid").orderBy("lid")
    assert [r.v for r in out.collect()] == [1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 4.0]


def test_asof_midpoint_goes_back_and_missing_key(spark):
    left = spark.createDataFrame([("a", 1, ts(6)), ("a", 2, ts(7)), ("z", 3, ts(1))], "k string, lid long, t timestamp_ntz")
    right = spark.createDataFrame([("a", 1, ts(0), 0.0), ("a", 2, ts(12), 0.403453496)], "k string, rid long, t timestamp_ntz, v double")
    out = {r.lid: r.v for r in nearest_asof(left, [RightInput(right, "t", "rid", {"v": "v"})], ["k"], "t", "lid").collect()}
    assert out == {1: 0.0, 2: 0.403453496, 3: None}


def sequential_ewma(x, span=12):
    a = 2.0 / (span + 1)
    y, gap, out = None, 0, []
    for v in x:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            gap += 1
            out.append(y)
            continue
        if y is None:
            y = v
        else:
            w = (1 - a) ** (gap + 1)
            y = (w * y + a * v) / (w + a)
        gap = 0
        out.append(y)
    return out


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.normal(size=3000)] + [("dup", 1.0)] * 40 + [("dup", 2.0)] * 9
    rows += [("crowded", 0.9999 + i * 1e-9) for i in range(990)] + [("crowded", 1e9 * i) for i in range(10)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0)] + [("nullish", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"q50": 0.5, "q90": 0.9}).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    for key, g in pdf.groupby("k"):
        assert got[key].n == len(g)
        assert math.isclose(got[key].q50, float(np.quantile(g.v, 0.5)), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(got[key].q90, float(np.quantile(g.v, 0.9)), rel_tol=1e-12, abs_tol=1e-12)
    assert "nullish" not in got


@pytest.mark.parametrize("n", [1, 2, 5])
def test_tiny_series(spark, n):
    df = spark.createDataFrame([("a", i, ts(i), float(i)) for i in range(n)], "k string, id long, t timestamp_ntz, v double")
    out = interpolate_linear(Series(df, ["k"], ["t", "id"], ts="t"), ["v"]).finish()
    assert out.count() == n


def test_history_features_match_pandas(spark):
    from spanwatch.plans import telemetry
    from tests.conftest import tables_dir

    clean = telemetry.clean_records(spark, tables_dir("odd"))
    got = telemetry.history_features(clean, ["Deflection_mm", "Tilt_deg"]).toPandas()
    pdf = clean.select("record_id", "bridge_id", "timestamp", "Deflection_mm", "Tilt_deg").toPandas()
    pdf = pdf.sort_values(["bridge_id", "timestamp", "record_id"])
    g = pdf.groupby("bridge_id")
    want = pd.DataFrame({"record_id": pdf.record_id})
    want["bridge_age_index"] = g.cumcount()
    for c in ("Deflection_mm", "Tilt_deg"):
        want[f"{c}_diff_1"] = g[c].diff()
        want[f"{c}_roll_mean_6"] = g[c].transform(lambda x: x.rolling(6, min_periods=1).mean())
        want[f"{c}_roll_std_12"] = g[c].transform(lambda x: x.rolling(12, min_periods=2).std())
        want[f"{c}_ewm_12"] = g[c].transform(lambda x: x.ewm(span=12, adjust=False, ignore_na=False).mean())
    m = want.merge(got, on="record_id", suffixes=("_want", ""))
    assert len(m) == len(pdf) == len(got)
    assert (m["bridge_age_index_want"] == m["bridge_age_index"]).all()
    for c in ("Deflection_mm", "Tilt_deg"):
        for k in ("diff_1", "roll_mean_6", "roll_std_12", "ewm_12"):
            a = m[f"{c}_{k}_want"].to_numpy(dtype=float)
            b = m[f"{c}_{k}"].to_numpy(dtype=float)
            assert np.allclose(a, b, equal_nan=True, rtol=1e-9, atol=1e-9), (c, k)


def test_short_keys_are_not_counted_by_time_bucket(spark):
    df = spark.createDataFrame([("a", i, ts(i), float(i)) for i in range(20)], "k string, id long, t timestamp_ntz, v double")
    s = Series(df, ["k"], ["t", "id"], ts="t", lookback=2)
    assert s.long_keys is None
    plan = forward_fill(s, {"ff": "v"}).df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
