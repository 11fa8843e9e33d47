WITH {{clean_telemetry}},
pos AS (
  SELECT bridge_id, record_id, timestamp, coalesce(Deflection_mm, 0.0) AS v,
    row_number() OVER (PARTITION BY bridge_id ORDER BY timestamp, record_id) - 1 AS i,
    count(*) OVER (PARTITION BY bridge_id) AS big_n
  FROM clean
),
steps AS (
  SELECT *, least(big_n, 72) AS small_n, greatest(1, floor(big_n / least(big_n, 72))) AS step FROM pos
),
kept AS (
  SELECT * FROM steps WHERE i % step = 0 AND i < small_n * step
)
SELECT bridge_id, record_id, timestamp, CAST(i / step AS INTEGER) AS sample_index,
  (v - min(v) OVER b) / (max(v) OVER b - min(v) OVER b + 1e-9) AS magnitude_norm
FROM kept WINDOW b AS (PARTITION BY bridge_id)
