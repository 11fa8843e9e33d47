WITH {{radar_files}}
SELECT bridge_id, file_name, frame_date,
  CAST(row_number() OVER (PARTITION BY bridge_id ORDER BY file_name) - 1 AS INTEGER) AS name_index,
  CAST(row_number() OVER (PARTITION BY bridge_id ORDER BY frame_date NULLS LAST, file_name) - 1 AS INTEGER) AS time_index
FROM checked
WHERE is_image
