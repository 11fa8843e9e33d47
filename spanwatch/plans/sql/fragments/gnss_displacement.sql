fixes AS (
  -- distinct fixes, NaN read as null
  SELECT bridge_id, fix_id, timestamp,
    CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
    CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
    CASE WHEN isnan(z) THEN NULL ELSE z END AS z
  FROM (SELECT *, row_number() OVER (PARTITION BY fix_id) AS copy_no FROM gnss_positions)
  WHERE copy_no = 1
),
disp AS (
  SELECT bridge_id, fix_id, timestamp,
    x - first_value(x) OVER w AS dx,
    y - first_value(y) OVER w AS dy,
    z - first_value(z) OVER w AS dz
  FROM fixes
  WINDOW w AS (PARTITION BY bridge_id ORDER BY timestamp, fix_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
gnss_an AS (
  SELECT bridge_id, fix_id, timestamp,
    1000 * sqrt(dx * dx + dy * dy) AS horizontal_mm,
    dz * 1000 AS vertical_mm,
    1000 * sqrt(dx * dx + dy * dy + dz * dz) AS total_mm,
    CASE WHEN abs(dz * 1000) >= 5 THEN 1 ELSE 0 END AS threshold_exceeded
  FROM disp
)
