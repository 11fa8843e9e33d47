files AS (
  SELECT bridge_id, file_name, height, width, n_channels, pixels,
    regexp_matches(lower(file_name), '\.(png|jpg|jpeg|tif|tiff)$') AS is_image,
    (pixels IS NOT NULL AND height IS NOT NULL AND width IS NOT NULL AND n_channels IS NOT NULL) AS has_pixels,
    CASE WHEN regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), '_(\d{8})$', 1) <> ''
         THEN CAST(try_strptime(regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), '_(\d{8})$', 1), '%Y%m%d') AS DATE) END AS frame_date
  FROM radar_frames
),
checked AS (
  SELECT *, has_pixels AND octet_length(pixels) = CAST(height AS BIGINT) * width * n_channels AS byte_ok FROM files
)
