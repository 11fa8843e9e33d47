WITH {{clean_telemetry}},
{{rule_label}},
ls AS (SELECT record_id, label, coalesce(Anomaly_Detection_Score, 0.0) AS p, CASE WHEN coalesce(Anomaly_Detection_Score, 0.0) >= 0.5 THEN 1 ELSE 0 END AS flag FROM labelled),
agg AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE flag = 1) AS predicted_positives,
    count(*) FILTER (WHERE flag = 1 AND label = 1) AS true_positives FROM ls
),
pr AS (
  SELECT *, CASE WHEN predicted_positives = 0 THEN 0.0 ELSE true_positives / predicted_positives END AS precision,
    CASE WHEN positives = 0 THEN 0.0 ELSE true_positives / positives END AS recall FROM agg
)
SELECT rows, positives, predicted_positives, true_positives, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN rows = 0 THEN NULL ELSE positives / rows END AS positive_rate
FROM pr
