WITH {{clean_telemetry}}
SELECT c.record_id, c.bridge_id, c.timestamp, r.bridge_name, r.lat, r.lon, r.city, r.region
FROM clean c LEFT JOIN bridge_registry r ON r.bridge_id = c.bridge_id
