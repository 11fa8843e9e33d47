"""Physical plans: no nested-loop or cartesian joins, no single-task windows over fact rows, pruned scans."""

from __future__ import annotations

import re

import pytest

from spanwatch.plans import monitoring, reports, telemetry
from spanwatch.sources.tables import read_table
from tests.conftest import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, t: monitoring.fuse(
            monitoring.gnss_analysis_frame(read_table(s, t, "gnss_positions")),
            monitoring.insar_normalized(monitoring.insar_observations(read_table(s, t, "insar_series"))),
        ),
        lambda s, t: monitoring.sensor_features_frame(monitoring.sensor_readings(read_table(s, t, "sensor_readings"))),
        lambda s, t: telemetry.derived_gnss_view(s, t),
        lambda s, t: reports.top_risk_events(s, t),
    ],
    ids=["fusion", "sensor_features", "derived_gnss_view", "top_risk_events"],
)
def test_no_single_task_or_pairwise_plans(spark, build):
    plan = plan_text(build(spark, tables_dir("sf0.01")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "SinglePartition" not in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = plan_text(reports.top_risk_events(spark, tables_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(reports.fleet_kpis(spark, tables_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 4 for s in schemas)
