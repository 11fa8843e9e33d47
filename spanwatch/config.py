"""Default constants of the monitoring jobs.

Each job takes these as keyword defaults, so a caller can tune them per run.
"""

# Alert limits, millimetres; a value on the limit raises the alert.
GNSS_VERTICAL_ALERT_MM = 5.0
INSAR_ALERT_MM = 8.0

# Fusion weights of the GNSS vertical and the InSAR line-of-sight displacement.
FUSION_WEIGHT_GNSS = 0.6
FUSION_WEIGHT_INSAR = 0.4

# Outlier model: share of rows marked by the forest, and the score cut.
CONTAMINATION = 0.1
OUTLIER_SCORE_CUT = 0.7
MIN_OUTLIER_ROWS = 5

# Seed for every repeatable draw.
SEED = 42

# Radar change detection: quantile of positive change that marks a pixel.
MASK_QUANTILE = 0.97

# Small constants that keep divisions finite.
MINMAX_EPS = 1e-9
RATIO_EPS = 1e-6
F1_EPS = 1e-12

# Risk label rule.
ANOMALY_SCORE_CUT = 0.8
FAILURE_PROBABILITY_CUT = 0.12

# Stand-in risk score: the feed provider's own anomaly score, flagged at 0.5.
STAND_IN_THRESHOLD = 0.5
