WITH {{clean_telemetry}},
{{stand_in}}
SELECT count(*) AS rows, count(DISTINCT bridge_id) AS bridges, CAST(coalesce(sum(anomaly), 0) AS BIGINT) AS anomalies, 0.5 AS threshold FROM scored
