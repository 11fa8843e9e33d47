WITH {{clean_telemetry}},
{{stand_in}}
SELECT count(DISTINCT bridge_id) AS bridges, CAST(coalesce(sum(anomaly), 0) AS BIGINT) AS total_anomalies, max(anomaly_probability) AS peak_risk FROM scored
