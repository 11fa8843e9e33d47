WITH {{clean_telemetry}}
SELECT record_id, bridge_id, timestamp,
  coalesce(last_value(Deflection_mm + 0.3 * Tilt_deg IGNORE NULLS) OVER (
    PARTITION BY bridge_id ORDER BY timestamp, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS los_displacement
FROM clean
