WITH {{clean_telemetry}}
SELECT record_id, bridge_id, timestamp,
  1000 + coalesce(last_value(Displacement_mm IGNORE NULLS) OVER w, 0.0) / 1000 AS x,
  2000 + coalesce(last_value(Soil_Settlement_mm IGNORE NULLS) OVER w, 0.0) / 1000 AS y,
  50 - coalesce(last_value(Deflection_mm IGNORE NULLS) OVER w, 0.0) / 1000 AS z
FROM clean
WINDOW w AS (PARTITION BY bridge_id ORDER BY timestamp, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
