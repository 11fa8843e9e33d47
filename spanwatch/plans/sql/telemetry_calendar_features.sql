WITH {{clean_telemetry}}
SELECT record_id, bridge_id, timestamp,
  CAST(hour(timestamp) AS INTEGER) AS hour,
  CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek,
  CAST(month(timestamp) AS INTEGER) AS month,
  CAST(dayofyear(timestamp) AS INTEGER) AS dayofyear,
  sin(2 * pi() * hour(timestamp) / 24.0) AS hour_sin,
  cos(2 * pi() * hour(timestamp) / 24.0) AS hour_cos,
  sin(2 * pi() * dayofyear(timestamp) / 365.0) AS day_sin,
  cos(2 * pi() * dayofyear(timestamp) / 365.0) AS day_cos
FROM clean
