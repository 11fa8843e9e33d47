"""Movement trends equal plain NumPy on the dirty tables and on small made-up series."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from spanwatch.plans import monitoring, trends
from spanwatch.sources.tables import read_table
from tests.conftest import tables_dir


def test_rates_equal_brute_force(spark):
    gnss = monitoring.gnss_analysis_frame(read_table(spark, tables_dir("odd"), "gnss_positions")).collect()
    insar = monitoring.insar_analysis_frame(read_table(spark, tables_dir("odd"), "insar_series")).collect()
    values = defaultdict(lambda: defaultdict(list))
    for source, rows, column in (("gnss", gnss, "vertical_mm"), ("insar", insar, "los_disp_norm")):
        for r in rows:
            if r[column] is not None:
                values[r.bridge_id, source][r.timestamp.year * 12 + r.timestamp.month].append(r[column])
    got = {(r.bridge_id, r.source): r for r in trends.movement_rates(spark, tables_dir("odd")).collect()}
    assert got.keys() == {k for k, months in values.items() if len(months) > 1} and len(got) > 3
    for key, r in got.items():
        last = max(values[key])
        at, medians = zip(*[(m - last, np.median(v)) for m, v in values[key].items()], strict=True)
        slope, level = np.polyfit(at, medians, 1)
        limit = 5 if key[1] == "gnss" else 8
        left = 0 if abs(level) >= limit else max((limit - level) / slope, (-limit - level) / slope)
        assert r.months == len(at)
        assert (r.mm_per_year, r.level_mm, r.months_to_limit) == (pytest.approx(12 * slope, abs=1e-6), pytest.approx(level, abs=1e-6), pytest.approx(left, rel=1e-6))


def test_still_rising_and_short_series(spark):
    rows = [(b, "gnss", dt.datetime(2023 + m // 12, m % 12 + 1, 3), mm, 5.0) for b, m, mm in [
        ("still", 10, 0.0), ("still", 13, 0.0), ("up", 10, 1.0), ("up", 12, 2.0), ("down", 11, 0.0), ("down", 12, -2.0), ("over", 11, 5.0), ("over", 12, 6.0), ("short", 11, 1.0), ("short", 12, None),
    ]]
    got = trends.monthly_trends(spark.createDataFrame(rows, "bridge_id string, source string, timestamp timestamp_ntz, mm double, limit_mm double"))
    assert {r.bridge_id: (r.months, round(r.mm_per_year, 6), round(r.level_mm, 6), r.months_to_limit and round(r.months_to_limit, 6)) for r in got.collect()} == {
        "still": (2, 0.0, 0.0, None), "up": (2, 6.0, 2.0, 6.0), "down": (2, -24.0, -2.0, 1.5), "over": (2, 12.0, 6.0, 0.0),
    }
