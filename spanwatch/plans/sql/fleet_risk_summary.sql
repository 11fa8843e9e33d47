WITH {{clean_telemetry}},
{{stand_in}}
SELECT r.bridge_id, r.bridge_name, r.lat, r.lon, r.city, r.region,
  CAST(coalesce(s.anomaly_count, 0) AS BIGINT) AS anomaly_count,
  coalesce(s.avg_probability, 0.0) AS avg_probability,
  coalesce(s.max_probability, 0.0) AS max_probability
FROM bridge_registry r LEFT JOIN (
  SELECT bridge_id, sum(anomaly) AS anomaly_count, avg(anomaly_probability) AS avg_probability, max(anomaly_probability) AS max_probability
  FROM scored GROUP BY bridge_id
) s ON s.bridge_id = r.bridge_id
