WITH {{clean_telemetry}}
SELECT r.bridge_id,
  CAST(coalesce(t.n, 0) AS BIGINT) AS telemetry_rows,
  CAST(coalesce(g.n, 0) AS BIGINT) AS gnss_rows,
  CAST(coalesce(i.n, 0) AS BIGINT) AS insar_rows,
  CAST(coalesce(s.n, 0) AS BIGINT) AS sensor_rows,
  CAST(coalesce(f.n, 0) AS BIGINT) AS image_frames
FROM bridge_registry r
LEFT JOIN (SELECT bridge_id, count(*) AS n FROM clean GROUP BY 1) t ON t.bridge_id = r.bridge_id
LEFT JOIN (SELECT bridge_id, count(DISTINCT fix_id) AS n FROM gnss_positions GROUP BY 1) g ON g.bridge_id = r.bridge_id
LEFT JOIN (SELECT bridge_id, count(DISTINCT obs_id) AS n FROM insar_series GROUP BY 1) i ON i.bridge_id = r.bridge_id
LEFT JOIN (SELECT bridge_id, count(DISTINCT reading_id) AS n FROM sensor_readings GROUP BY 1) s ON s.bridge_id = r.bridge_id
LEFT JOIN (SELECT bridge_id, count(*) AS n FROM radar_frames WHERE regexp_matches(lower(file_name), '\.(png|jpg|jpeg|tif|tiff)$') GROUP BY 1) f ON f.bridge_id = r.bridge_id
