WITH {{gnss_displacement}},
drift AS (
  SELECT bridge_id, dz * 1000 AS z_mm,
    sqrt((dx * 1000) * (dx * 1000) + (dy * 1000) * (dy * 1000) + (dz * 1000) * (dz * 1000)) AS total_mm
  FROM disp
  WHERE dx IS NOT NULL AND dy IS NOT NULL AND dz IS NOT NULL
)
SELECT bridge_id, count(*) AS samples, max(total_mm) AS peak_drift_mm, max(z_mm) - min(z_mm) AS vertical_span_mm
FROM drift GROUP BY bridge_id
