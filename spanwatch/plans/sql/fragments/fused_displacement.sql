fusion_match AS (
  SELECT g.bridge_id, g.fix_id, g.timestamp, g.vertical_mm AS gnss_dz_mm, i.los_disp_norm,
    row_number() OVER (PARTITION BY g.fix_id ORDER BY
      abs(epoch_us(i.timestamp) - epoch_us(g.timestamp)), i.timestamp,
      CASE WHEN i.timestamp <= g.timestamp THEN -i.obs_id ELSE i.obs_id END) AS rk
  FROM gnss_an g LEFT JOIN insar_norm i ON i.bridge_id = g.bridge_id
),
fused AS (
  SELECT bridge_id, fix_id, timestamp, gnss_dz_mm, los_disp_norm, 0.6 * gnss_dz_mm + 0.4 * los_disp_norm AS fused_disp
  FROM fusion_match WHERE rk = 1
)
