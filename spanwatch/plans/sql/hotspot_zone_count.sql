WITH {{clean_telemetry}}
SELECT bridge_id, count(DISTINCT coalesce(Vibration_Anomaly_Location, 'Deck')) AS hotspot_zones FROM clean GROUP BY bridge_id
