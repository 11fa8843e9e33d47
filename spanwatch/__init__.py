"""spanwatch: Spark jobs that monitor a fleet of bridges.

The library turns GNSS fixes, InSAR line-of-sight series, on-site sensor logs,
radar image frames and wide structural telemetry into baselined displacement,
fused alerts, outlier scores, radar change maps, risk-model predictions and
fleet reports.  Every job is a DataFrame plan keyed by ``bridge_id`` so one run
covers the whole fleet; the jobs are written to stay balanced when a single
bridge carries a large share of the rows.
"""

__version__ = "0.1.0"
