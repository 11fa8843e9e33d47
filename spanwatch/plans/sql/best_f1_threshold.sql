WITH {{clean_telemetry}},
{{rule_label}},
ls AS (SELECT record_id, label, coalesce(Anomaly_Detection_Score, 0.0) AS p, CASE WHEN coalesce(Anomaly_Detection_Score, 0.0) >= 0.5 THEN 1 ELSE 0 END AS flag FROM labelled),
{{score_curve}},
f AS (
  SELECT s, tp / predicted AS precision, tp / (SELECT P FROM totals) AS recall FROM curve WHERE (SELECT P FROM totals) > 0
),
g AS (SELECT *, 2.0 * precision * recall / (precision + recall + 1e-12) AS f1 FROM f),
best AS (SELECT * FROM g ORDER BY f1 DESC, s ASC LIMIT 1)
SELECT coalesce((SELECT s FROM best), 0.5) AS threshold, coalesce((SELECT precision FROM best), 0.0) AS precision,
  coalesce((SELECT recall FROM best), 0.0) AS recall, coalesce((SELECT f1 FROM best), 0.0) AS f1
