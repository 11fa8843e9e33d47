WITH {{gnss_displacement}}
SELECT bridge_id, fix_id, timestamp, dx * 1000 AS x_mm, dy * 1000 AS y_mm, dz * 1000 AS z_mm,
  sqrt((dx * 1000) * (dx * 1000) + (dy * 1000) * (dy * 1000) + (dz * 1000) * (dz * 1000)) AS total_mm
FROM disp
WHERE dx IS NOT NULL AND dy IS NOT NULL AND dz IS NOT NULL
