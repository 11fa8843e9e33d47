obs AS (
  SELECT bridge_id, obs_id, timestamp,
    CASE WHEN isnan(los_displacement) THEN NULL ELSE los_displacement END AS los_displacement,
    CASE WHEN isnan(los_disp_norm) THEN NULL ELSE los_disp_norm END AS los_disp_norm
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id) AS copy_no FROM insar_series)
  WHERE copy_no = 1
),
insar_norm AS (
  SELECT bridge_id, obs_id, timestamp,
    CASE WHEN bool_or(los_displacement IS NOT NULL) OVER (PARTITION BY bridge_id)
         THEN los_displacement - first_value(los_displacement) OVER (
           PARTITION BY bridge_id ORDER BY timestamp, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         ELSE los_disp_norm END AS los_disp_norm
  FROM obs
),
insar_an AS (
  SELECT bridge_id, obs_id, timestamp, los_disp_norm, abs(los_disp_norm) AS abs_los_disp,
    CASE WHEN abs(los_disp_norm) >= 8 THEN 1 ELSE 0 END AS threshold_exceeded
  FROM insar_norm
)
