WITH {{radar_files}},
base AS (
  SELECT bridge_id, arg_min(height, file_name) AS bh, arg_min(width, file_name) AS bw
  FROM checked WHERE is_image AND byte_ok GROUP BY bridge_id
),
reasons AS (
  SELECT c.bridge_id, c.file_name,
    CASE WHEN NOT c.is_image THEN 'not_image'
         WHEN NOT c.has_pixels THEN 'no_pixels'
         WHEN NOT c.byte_ok THEN 'byte_count'
         WHEN c.height <> b.bh OR c.width <> b.bw THEN 'size_mismatch' END AS reason
  FROM checked c LEFT JOIN base b ON b.bridge_id = c.bridge_id
)
SELECT bridge_id, file_name, reason FROM reasons WHERE reason IS NOT NULL
