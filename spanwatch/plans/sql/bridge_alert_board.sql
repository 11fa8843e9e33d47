WITH {{clean_telemetry}},
{{rule_label}},
{{gnss_displacement}},
{{insar_normalized}}
SELECT r.bridge_id,
  CAST(coalesce(g.hits, 0) AS BIGINT) AS gnss_hits,
  CAST(coalesce(i.hits, 0) AS BIGINT) AS insar_hits,
  CAST(coalesce(l.pos, 0) AS BIGINT) AS rule_positives,
  g.max_v AS max_abs_vertical_mm,
  i.max_l AS max_abs_los_mm
FROM bridge_registry r
LEFT JOIN (SELECT bridge_id, sum(threshold_exceeded) AS hits, max(abs(vertical_mm)) AS max_v FROM gnss_an GROUP BY 1) g ON g.bridge_id = r.bridge_id
LEFT JOIN (SELECT bridge_id, sum(threshold_exceeded) AS hits, max(abs_los_disp) AS max_l FROM insar_an GROUP BY 1) i ON i.bridge_id = r.bridge_id
LEFT JOIN (SELECT bridge_id, sum(label) AS pos FROM labelled GROUP BY 1) l ON l.bridge_id = r.bridge_id
