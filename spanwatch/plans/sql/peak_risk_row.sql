WITH {{clean_telemetry}},
{{stand_in}},
{{risk_ranked}}
SELECT bridge_id, record_id, timestamp, anomaly_probability FROM ranked WHERE rank = 1
