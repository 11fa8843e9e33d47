"""Incident jobs equal plain Python on the dirty tables, with series cut into very small chunks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanwatch.plans import incidents, monitoring, outliers, telemetry
from spanwatch.sources.tables import read_table
from tests.conftest import tables_dir

HOUR = dt.timedelta(hours=1)


def by_bridge(rows) -> dict[str, list]:
    out = defaultdict(list)
    for r in rows:
        out[r.bridge_id].append(r)
    return out


@pytest.fixture(scope="module")
def hits(spark):
    return incidents.all_alerts(spark, tables_dir("odd")).collect()


def test_episodes_equal_brute_force(spark, hits):
    want = {}
    for bridge, own in by_bridge(hits).items():
        last = None
        for r in sorted(own, key=lambda r: r.timestamp):
            if last is None or r.timestamp - last > 12 * 24 * HOUR:
                current = want[bridge, r.timestamp] = [None, 0, 0, 0.0]
            current[0] = last = r.timestamp
            current[1 if r.kind == "gnss" else 2] += 1
            current[3] = max(current[3], r.mm)
    got = {(r.bridge_id, r.started): [r.ended, r.gnss_hits, r.insar_hits, r.peak_mm] for r in incidents.alert_episodes(spark, tables_dir("odd")).collect()}
    assert len(want) > 3 and got == want


def test_outages_equal_brute_force(spark):
    want = set()
    for source, table in {"gnss": "gnss_positions", "insar": "insar_series", "sensor": "sensor_readings"}.items():
        limit = 2 * incidents.INTERVAL_HOURS[source] * HOUR
        times = {b: sorted({r.timestamp for r in own}) for b, own in by_bridge(read_table(spark, tables_dir("odd"), table).select("bridge_id", "timestamp").collect()).items()}
        latest = max(t[-1] for t in times.values())
        for bridge, own in times.items():
            want |= {(bridge, source, a, b, (b - a) / (24 * HOUR)) for a, b in zip(own, own[1:], strict=False) if b - a > limit}
            if latest - own[-1] > limit:
                want.add((bridge, source, own[-1], None, (latest - own[-1]) / (24 * HOUR)))
    got = incidents.monitoring_outages(spark, tables_dir("odd")).collect()
    assert len(want) > 3 and {tuple(r) for r in got} == want and len(got) == len(want)


def test_silent_bridges_have_an_open_outage(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [("A", "gnss", day), ("A", "gnss", day), ("B", "gnss", day + 60 * HOUR), ("B", "gnss", day), ("C", "sensor", day), ("D", "gnss", day + 12 * HOUR)]
    got = incidents.outages(spark.createDataFrame(rows, "bridge_id string, source string, timestamp timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {("A", "gnss", day, None, 2.5), ("B", "gnss", day, day + 60 * HOUR, 2.5)}


def test_agreement_equals_brute_force(spark, hits):
    fixes = monitoring.gnss_analysis_frame(read_table(spark, tables_dir("odd"), "gnss_positions")).select("bridge_id", "fix_id", "timestamp", (F.col("fix_id") % 5 == 0).cast("int").alias("anomaly"))
    alarms, got = by_bridge(hits), {r.bridge_id: r for r in incidents.agreement(fixes, incidents.all_alerts(spark, tables_dir("odd"))).collect()}
    caught = 0
    for bridge, own in by_bridge(fixes.collect()).items():
        marked, alerts = [r.timestamp for r in own if r.anomaly], [r.timestamp for r in alarms[bridge]]
        confirmed = sum(any(abs(a - b) <= 24 * HOUR for b in alerts) for a in marked)
        found = sum(any(abs(a - b) <= 24 * HOUR for b in marked) for a in alerts)
        r = got.pop(bridge)
        assert (r.outliers, r.outliers_confirmed, r.alerts, r.alerts_caught) == (len(marked), confirmed, len(alerts), found)
        assert r.outlier_agreement == (confirmed / len(marked) if marked else None) and r.alert_agreement == (found / len(alerts) if alerts else None)
        caught += found
    assert not got and caught


def test_fault_ramps_equal_brute_force(spark):
    features = monitoring.sensor_features_frame(monitoring.sensor_readings(read_table(spark, tables_dir("odd"), "sensor_readings")))
    rows = features.select("bridge_id", "timestamp", F.col("vibration_rms_roll3").alias("v")).collect()
    rows += [r for b in ("quiet", "late") for r in spark.createDataFrame([(b, dt.datetime(2024, 3 if b == "quiet" else 6, d), 1.0) for d in (1, 2)], "bridge_id string, timestamp timestamp_ntz, v double").collect()]
    table = spark.createDataFrame(rows, "bridge_id string, timestamp timestamp_ntz, vibration_rms_roll3 double")
    got = {r.bridge_id: tuple(r)[1:] for r in incidents.fault_ramps(table).collect()}
    for bridge, own in by_bridge(rows).items():
        early = [r.v for r in own if r.timestamp < dt.datetime(2024, 4, 1) and r.v is not None]
        base = float(np.quantile(early, 0.95)) if early else None
        quiet = [r.timestamp.date() for r in own if base is None or r.v is None or r.v - base <= 1e-9]
        after = [r.timestamp.date() for r in own if not quiet or r.timestamp.date() > max(quiet)]
        found = got.pop(bridge)
        assert found[0] == pytest.approx(base) and found[1:] == (min(after, default=None), len(after))
    assert not got


def test_forecast_errors_equal_brute_force(spark):
    clean = telemetry.clean_records(spark, tables_dir("odd"))
    want = defaultdict(lambda: [0, []])
    for bridge, own in by_bridge(clean.collect()).items():
        known = [(r.timestamp, r.record_id, r.Structural_Health_Index_SHI) for r in own if r.Structural_Health_Index_SHI is not None]
        for r in own:
            for horizon, (column, hours) in incidents.FORECAST_HOURS.items():
                if r[column] is not None:
                    due = r.timestamp + hours * HOUR
                    want[bridge, horizon][0] += 1
                    nearest = min(known, key=lambda k: (abs(k[0] - due), k[0], k[1]), default=None)
                    if nearest and abs(nearest[0] - due) <= 12 * HOUR:
                        want[bridge, horizon][1].append(r[column] - nearest[2])
    got = incidents.forecast_errors(clean).collect()
    assert len(got) == len(want)
    for r in got:
        forecasts, errors = want[r.bridge_id, r.horizon]
        assert (r.forecasts, r.scored) == (forecasts, len(errors))
        if errors:
            assert (r.mae, r.bias) == (pytest.approx(np.mean(np.abs(errors))), pytest.approx(np.mean(errors)))
        else:
            assert r.mae is None and r.bias is None


def test_stored_outlier_model_repeats_its_training_scores(spark, out_dir):
    """The flags follow from score and cut; another bridge and another range get their defined results."""
    trained = outliers.outlier_detection(spark, tables_dir("odd"), f"{out_dir}/outliers")
    again = outliers.outlier_batch_scoring(spark, tables_dir("odd"), f"{out_dir}/outliers", f"{out_dir}/outliers/outlier_model")
    want = {r.fix_id: (r.anomaly_score, r.anomaly) for r in trained.collect()}
    got = {r.fix_id: (r.anomaly_score, r.anomaly) for r in again.collect()}
    assert got.keys() == want.keys() and any(flag for _, flag in want.values())
    assert all(got[i][0] == pytest.approx(score) and got[i][1] == flag for i, (score, flag) in want.items())
    for bridge, own in by_bridge(trained.collect()).items():
        scores = [r.anomaly_score for r in own]
        cut = np.quantile(scores, 0.9)
        assert len(own) < 5 or all(r.anomaly == (r.anomaly_score > cut or r.anomaly_score >= 0.7) for r in own), bridge
    ranges = spark.createDataFrame([("A", 9, 0.2, 0.4, 0.5), ("few", 4, 0.2, 0.4, 0.5), ("flat", 9, 0.2, 0.2, 0.0)], "bridge_id string, rows long, raw_score_min double, raw_score_max double, score_cut double")
    new = spark.createDataFrame([("A", 0.6), ("A", 0.3), ("few", 0.9), ("flat", 0.9), ("unknown", 0.9)], "bridge_id string, raw_score double")
    judged = [(r.bridge_id, r.anomaly_score and round(r.anomaly_score, 6), r.anomaly) for r in outliers.judge(new, ranges).collect()]
    assert sorted(judged, key=str) == sorted([("A", 2.0, 1), ("A", 0.5, 0), ("few", 0.0, 0), ("flat", 0.0, 0), ("unknown", None, 0)], key=str)
