scored AS (
  SELECT *, coalesce(Anomaly_Detection_Score, 0.0) AS anomaly_probability,
    CASE WHEN coalesce(Anomaly_Detection_Score, 0.0) >= 0.5 THEN 1 ELSE 0 END AS anomaly
  FROM clean
)
