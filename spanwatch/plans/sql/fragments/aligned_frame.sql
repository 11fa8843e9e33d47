sensor_match AS (
  SELECT l.fix_id, r.temperature_c AS sensor_temperature_c, r.humidity_pct AS sensor_humidity_pct, r.vibration_rms AS sensor_vibration_rms, r.strain_ue AS sensor_strain_ue, r.tilt_x_deg AS sensor_tilt_x_deg, r.tilt_y_deg AS sensor_tilt_y_deg, r.acoustic_db AS sensor_acoustic_db, r.vibration_rms_roll3 AS sensor_vibration_rms_roll3, r.strain_gradient AS sensor_strain_gradient, r.acoustic_roll3 AS sensor_acoustic_roll3,
    row_number() OVER (PARTITION BY l.fix_id ORDER BY
      abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)), r.timestamp,
      CASE WHEN r.timestamp <= l.timestamp THEN -r.reading_id ELSE r.reading_id END) AS rk
  FROM fused l LEFT JOIN sensor_feat r ON r.bridge_id = l.bridge_id
),
gnss_match AS (
  SELECT l.fix_id, r.horizontal_mm AS gnss_horizontal_mm, r.vertical_mm AS gnss_vertical_mm, r.total_mm AS gnss_total_mm, r.threshold_exceeded AS gnss_threshold_exceeded,
    row_number() OVER (PARTITION BY l.fix_id ORDER BY
      abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)), r.timestamp,
      CASE WHEN r.timestamp <= l.timestamp THEN -r.fix_id ELSE r.fix_id END) AS rk
  FROM fused l LEFT JOIN gnss_an r ON r.bridge_id = l.bridge_id
),
insar_match AS (
  SELECT l.fix_id, r.los_disp_norm AS insar_los_disp_norm, r.abs_los_disp AS insar_abs_los_disp, r.threshold_exceeded AS insar_threshold_exceeded,
    row_number() OVER (PARTITION BY l.fix_id ORDER BY
      abs(epoch_us(r.timestamp) - epoch_us(l.timestamp)), r.timestamp,
      CASE WHEN r.timestamp <= l.timestamp THEN -r.obs_id ELSE r.obs_id END) AS rk
  FROM fused l LEFT JOIN insar_an r ON r.bridge_id = l.bridge_id
),
joined AS (
  SELECT f.bridge_id, f.fix_id, f.timestamp,
    CAST(gnss_dz_mm AS DOUBLE) AS gnss_dz_mm,
    CAST(los_disp_norm AS DOUBLE) AS los_disp_norm,
    CAST(fused_disp AS DOUBLE) AS fused_disp,
    CAST(sensor_temperature_c AS DOUBLE) AS sensor_temperature_c,
    CAST(sensor_humidity_pct AS DOUBLE) AS sensor_humidity_pct,
    CAST(sensor_vibration_rms AS DOUBLE) AS sensor_vibration_rms,
    CAST(sensor_strain_ue AS DOUBLE) AS sensor_strain_ue,
    CAST(sensor_tilt_x_deg AS DOUBLE) AS sensor_tilt_x_deg,
    CAST(sensor_tilt_y_deg AS DOUBLE) AS sensor_tilt_y_deg,
    CAST(sensor_acoustic_db AS DOUBLE) AS sensor_acoustic_db,
    CAST(sensor_vibration_rms_roll3 AS DOUBLE) AS sensor_vibration_rms_roll3,
    CAST(sensor_strain_gradient AS DOUBLE) AS sensor_strain_gradient,
    CAST(sensor_acoustic_roll3 AS DOUBLE) AS sensor_acoustic_roll3,
    CAST(gnss_horizontal_mm AS DOUBLE) AS gnss_horizontal_mm,
    CAST(gnss_vertical_mm AS DOUBLE) AS gnss_vertical_mm,
    CAST(gnss_total_mm AS DOUBLE) AS gnss_total_mm,
    CAST(gnss_threshold_exceeded AS DOUBLE) AS gnss_threshold_exceeded,
    CAST(insar_los_disp_norm AS DOUBLE) AS insar_los_disp_norm,
    CAST(insar_abs_los_disp AS DOUBLE) AS insar_abs_los_disp,
    CAST(insar_threshold_exceeded AS DOUBLE) AS insar_threshold_exceeded
  FROM fused f
  JOIN (SELECT * FROM sensor_match WHERE rk = 1) USING (fix_id)
  JOIN (SELECT * FROM gnss_match WHERE rk = 1) USING (fix_id)
  JOIN (SELECT * FROM insar_match WHERE rk = 1) USING (fix_id)
),
apos AS (
  SELECT *, row_number() OVER (PARTITION BY bridge_id ORDER BY timestamp, fix_id) - 1 AS p FROM joined
),
anear AS (
  SELECT *,
    last_value(CASE WHEN gnss_dz_mm IS NOT NULL THEN {'p': p, 'v': gnss_dz_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_gnss_dz_mm,
    first_value(CASE WHEN gnss_dz_mm IS NOT NULL THEN {'p': p, 'v': gnss_dz_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_gnss_dz_mm,
    last_value(CASE WHEN los_disp_norm IS NOT NULL THEN {'p': p, 'v': los_disp_norm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_los_disp_norm,
    first_value(CASE WHEN los_disp_norm IS NOT NULL THEN {'p': p, 'v': los_disp_norm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_los_disp_norm,
    last_value(CASE WHEN fused_disp IS NOT NULL THEN {'p': p, 'v': fused_disp} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_fused_disp,
    first_value(CASE WHEN fused_disp IS NOT NULL THEN {'p': p, 'v': fused_disp} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_fused_disp,
    last_value(CASE WHEN sensor_temperature_c IS NOT NULL THEN {'p': p, 'v': sensor_temperature_c} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_temperature_c,
    first_value(CASE WHEN sensor_temperature_c IS NOT NULL THEN {'p': p, 'v': sensor_temperature_c} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_temperature_c,
    last_value(CASE WHEN sensor_humidity_pct IS NOT NULL THEN {'p': p, 'v': sensor_humidity_pct} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_humidity_pct,
    first_value(CASE WHEN sensor_humidity_pct IS NOT NULL THEN {'p': p, 'v': sensor_humidity_pct} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_humidity_pct,
    last_value(CASE WHEN sensor_vibration_rms IS NOT NULL THEN {'p': p, 'v': sensor_vibration_rms} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_vibration_rms,
    first_value(CASE WHEN sensor_vibration_rms IS NOT NULL THEN {'p': p, 'v': sensor_vibration_rms} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_vibration_rms,
    last_value(CASE WHEN sensor_strain_ue IS NOT NULL THEN {'p': p, 'v': sensor_strain_ue} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_strain_ue,
    first_value(CASE WHEN sensor_strain_ue IS NOT NULL THEN {'p': p, 'v': sensor_strain_ue} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_strain_ue,
    last_value(CASE WHEN sensor_tilt_x_deg IS NOT NULL THEN {'p': p, 'v': sensor_tilt_x_deg} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_tilt_x_deg,
    first_value(CASE WHEN sensor_tilt_x_deg IS NOT NULL THEN {'p': p, 'v': sensor_tilt_x_deg} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_tilt_x_deg,
    last_value(CASE WHEN sensor_tilt_y_deg IS NOT NULL THEN {'p': p, 'v': sensor_tilt_y_deg} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_tilt_y_deg,
    first_value(CASE WHEN sensor_tilt_y_deg IS NOT NULL THEN {'p': p, 'v': sensor_tilt_y_deg} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_tilt_y_deg,
    last_value(CASE WHEN sensor_acoustic_db IS NOT NULL THEN {'p': p, 'v': sensor_acoustic_db} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_acoustic_db,
    first_value(CASE WHEN sensor_acoustic_db IS NOT NULL THEN {'p': p, 'v': sensor_acoustic_db} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_acoustic_db,
    last_value(CASE WHEN sensor_vibration_rms_roll3 IS NOT NULL THEN {'p': p, 'v': sensor_vibration_rms_roll3} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_vibration_rms_roll3,
    first_value(CASE WHEN sensor_vibration_rms_roll3 IS NOT NULL THEN {'p': p, 'v': sensor_vibration_rms_roll3} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_vibration_rms_roll3,
    last_value(CASE WHEN sensor_strain_gradient IS NOT NULL THEN {'p': p, 'v': sensor_strain_gradient} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_strain_gradient,
    first_value(CASE WHEN sensor_strain_gradient IS NOT NULL THEN {'p': p, 'v': sensor_strain_gradient} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_strain_gradient,
    last_value(CASE WHEN sensor_acoustic_roll3 IS NOT NULL THEN {'p': p, 'v': sensor_acoustic_roll3} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_sensor_acoustic_roll3,
    first_value(CASE WHEN sensor_acoustic_roll3 IS NOT NULL THEN {'p': p, 'v': sensor_acoustic_roll3} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_sensor_acoustic_roll3,
    last_value(CASE WHEN gnss_horizontal_mm IS NOT NULL THEN {'p': p, 'v': gnss_horizontal_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_gnss_horizontal_mm,
    first_value(CASE WHEN gnss_horizontal_mm IS NOT NULL THEN {'p': p, 'v': gnss_horizontal_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_gnss_horizontal_mm,
    last_value(CASE WHEN gnss_vertical_mm IS NOT NULL THEN {'p': p, 'v': gnss_vertical_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_gnss_vertical_mm,
    first_value(CASE WHEN gnss_vertical_mm IS NOT NULL THEN {'p': p, 'v': gnss_vertical_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_gnss_vertical_mm,
    last_value(CASE WHEN gnss_total_mm IS NOT NULL THEN {'p': p, 'v': gnss_total_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_gnss_total_mm,
    first_value(CASE WHEN gnss_total_mm IS NOT NULL THEN {'p': p, 'v': gnss_total_mm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_gnss_total_mm,
    last_value(CASE WHEN gnss_threshold_exceeded IS NOT NULL THEN {'p': p, 'v': gnss_threshold_exceeded} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_gnss_threshold_exceeded,
    first_value(CASE WHEN gnss_threshold_exceeded IS NOT NULL THEN {'p': p, 'v': gnss_threshold_exceeded} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_gnss_threshold_exceeded,
    last_value(CASE WHEN insar_los_disp_norm IS NOT NULL THEN {'p': p, 'v': insar_los_disp_norm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_insar_los_disp_norm,
    first_value(CASE WHEN insar_los_disp_norm IS NOT NULL THEN {'p': p, 'v': insar_los_disp_norm} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_insar_los_disp_norm,
    last_value(CASE WHEN insar_abs_los_disp IS NOT NULL THEN {'p': p, 'v': insar_abs_los_disp} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_insar_abs_los_disp,
    first_value(CASE WHEN insar_abs_los_disp IS NOT NULL THEN {'p': p, 'v': insar_abs_los_disp} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_insar_abs_los_disp,
    last_value(CASE WHEN insar_threshold_exceeded IS NOT NULL THEN {'p': p, 'v': insar_threshold_exceeded} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_insar_threshold_exceeded,
    first_value(CASE WHEN insar_threshold_exceeded IS NOT NULL THEN {'p': p, 'v': insar_threshold_exceeded} END IGNORE NULLS) OVER (PARTITION BY bridge_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_insar_threshold_exceeded
  FROM apos
),
aligned AS (
  SELECT bridge_id, fix_id, timestamp,
    coalesce(gnss_dz_mm, CASE WHEN pv_gnss_dz_mm IS NOT NULL AND nv_gnss_dz_mm IS NOT NULL THEN (nv_gnss_dz_mm.v - pv_gnss_dz_mm.v) / (nv_gnss_dz_mm.p - pv_gnss_dz_mm.p) * (p - pv_gnss_dz_mm.p) + pv_gnss_dz_mm.v WHEN pv_gnss_dz_mm IS NOT NULL THEN pv_gnss_dz_mm.v ELSE nv_gnss_dz_mm.v END) AS gnss_dz_mm,
    coalesce(los_disp_norm, CASE WHEN pv_los_disp_norm IS NOT NULL AND nv_los_disp_norm IS NOT NULL THEN (nv_los_disp_norm.v - pv_los_disp_norm.v) / (nv_los_disp_norm.p - pv_los_disp_norm.p) * (p - pv_los_disp_norm.p) + pv_los_disp_norm.v WHEN pv_los_disp_norm IS NOT NULL THEN pv_los_disp_norm.v ELSE nv_los_disp_norm.v END) AS los_disp_norm,
    coalesce(fused_disp, CASE WHEN pv_fused_disp IS NOT NULL AND nv_fused_disp IS NOT NULL THEN (nv_fused_disp.v - pv_fused_disp.v) / (nv_fused_disp.p - pv_fused_disp.p) * (p - pv_fused_disp.p) + pv_fused_disp.v WHEN pv_fused_disp IS NOT NULL THEN pv_fused_disp.v ELSE nv_fused_disp.v END) AS fused_disp,
    coalesce(sensor_temperature_c, CASE WHEN pv_sensor_temperature_c IS NOT NULL AND nv_sensor_temperature_c IS NOT NULL THEN (nv_sensor_temperature_c.v - pv_sensor_temperature_c.v) / (nv_sensor_temperature_c.p - pv_sensor_temperature_c.p) * (p - pv_sensor_temperature_c.p) + pv_sensor_temperature_c.v WHEN pv_sensor_temperature_c IS NOT NULL THEN pv_sensor_temperature_c.v ELSE nv_sensor_temperature_c.v END) AS sensor_temperature_c,
    coalesce(sensor_humidity_pct, CASE WHEN pv_sensor_humidity_pct IS NOT NULL AND nv_sensor_humidity_pct IS NOT NULL THEN (nv_sensor_humidity_pct.v - pv_sensor_humidity_pct.v) / (nv_sensor_humidity_pct.p - pv_sensor_humidity_pct.p) * (p - pv_sensor_humidity_pct.p) + pv_sensor_humidity_pct.v WHEN pv_sensor_humidity_pct IS NOT NULL THEN pv_sensor_humidity_pct.v ELSE nv_sensor_humidity_pct.v END) AS sensor_humidity_pct,
    coalesce(sensor_vibration_rms, CASE WHEN pv_sensor_vibration_rms IS NOT NULL AND nv_sensor_vibration_rms IS NOT NULL THEN (nv_sensor_vibration_rms.v - pv_sensor_vibration_rms.v) / (nv_sensor_vibration_rms.p - pv_sensor_vibration_rms.p) * (p - pv_sensor_vibration_rms.p) + pv_sensor_vibration_rms.v WHEN pv_sensor_vibration_rms IS NOT NULL THEN pv_sensor_vibration_rms.v ELSE nv_sensor_vibration_rms.v END) AS sensor_vibration_rms,
    coalesce(sensor_strain_ue, CASE WHEN pv_sensor_strain_ue IS NOT NULL AND nv_sensor_strain_ue IS NOT NULL THEN (nv_sensor_strain_ue.v - pv_sensor_strain_ue.v) / (nv_sensor_strain_ue.p - pv_sensor_strain_ue.p) * (p - pv_sensor_strain_ue.p) + pv_sensor_strain_ue.v WHEN pv_sensor_strain_ue IS NOT NULL THEN pv_sensor_strain_ue.v ELSE nv_sensor_strain_ue.v END) AS sensor_strain_ue,
    coalesce(sensor_tilt_x_deg, CASE WHEN pv_sensor_tilt_x_deg IS NOT NULL AND nv_sensor_tilt_x_deg IS NOT NULL THEN (nv_sensor_tilt_x_deg.v - pv_sensor_tilt_x_deg.v) / (nv_sensor_tilt_x_deg.p - pv_sensor_tilt_x_deg.p) * (p - pv_sensor_tilt_x_deg.p) + pv_sensor_tilt_x_deg.v WHEN pv_sensor_tilt_x_deg IS NOT NULL THEN pv_sensor_tilt_x_deg.v ELSE nv_sensor_tilt_x_deg.v END) AS sensor_tilt_x_deg,
    coalesce(sensor_tilt_y_deg, CASE WHEN pv_sensor_tilt_y_deg IS NOT NULL AND nv_sensor_tilt_y_deg IS NOT NULL THEN (nv_sensor_tilt_y_deg.v - pv_sensor_tilt_y_deg.v) / (nv_sensor_tilt_y_deg.p - pv_sensor_tilt_y_deg.p) * (p - pv_sensor_tilt_y_deg.p) + pv_sensor_tilt_y_deg.v WHEN pv_sensor_tilt_y_deg IS NOT NULL THEN pv_sensor_tilt_y_deg.v ELSE nv_sensor_tilt_y_deg.v END) AS sensor_tilt_y_deg,
    coalesce(sensor_acoustic_db, CASE WHEN pv_sensor_acoustic_db IS NOT NULL AND nv_sensor_acoustic_db IS NOT NULL THEN (nv_sensor_acoustic_db.v - pv_sensor_acoustic_db.v) / (nv_sensor_acoustic_db.p - pv_sensor_acoustic_db.p) * (p - pv_sensor_acoustic_db.p) + pv_sensor_acoustic_db.v WHEN pv_sensor_acoustic_db IS NOT NULL THEN pv_sensor_acoustic_db.v ELSE nv_sensor_acoustic_db.v END) AS sensor_acoustic_db,
    coalesce(sensor_vibration_rms_roll3, CASE WHEN pv_sensor_vibration_rms_roll3 IS NOT NULL AND nv_sensor_vibration_rms_roll3 IS NOT NULL THEN (nv_sensor_vibration_rms_roll3.v - pv_sensor_vibration_rms_roll3.v) / (nv_sensor_vibration_rms_roll3.p - pv_sensor_vibration_rms_roll3.p) * (p - pv_sensor_vibration_rms_roll3.p) + pv_sensor_vibration_rms_roll3.v WHEN pv_sensor_vibration_rms_roll3 IS NOT NULL THEN pv_sensor_vibration_rms_roll3.v ELSE nv_sensor_vibration_rms_roll3.v END) AS sensor_vibration_rms_roll3,
    coalesce(sensor_strain_gradient, CASE WHEN pv_sensor_strain_gradient IS NOT NULL AND nv_sensor_strain_gradient IS NOT NULL THEN (nv_sensor_strain_gradient.v - pv_sensor_strain_gradient.v) / (nv_sensor_strain_gradient.p - pv_sensor_strain_gradient.p) * (p - pv_sensor_strain_gradient.p) + pv_sensor_strain_gradient.v WHEN pv_sensor_strain_gradient IS NOT NULL THEN pv_sensor_strain_gradient.v ELSE nv_sensor_strain_gradient.v END) AS sensor_strain_gradient,
    coalesce(sensor_acoustic_roll3, CASE WHEN pv_sensor_acoustic_roll3 IS NOT NULL AND nv_sensor_acoustic_roll3 IS NOT NULL THEN (nv_sensor_acoustic_roll3.v - pv_sensor_acoustic_roll3.v) / (nv_sensor_acoustic_roll3.p - pv_sensor_acoustic_roll3.p) * (p - pv_sensor_acoustic_roll3.p) + pv_sensor_acoustic_roll3.v WHEN pv_sensor_acoustic_roll3 IS NOT NULL THEN pv_sensor_acoustic_roll3.v ELSE nv_sensor_acoustic_roll3.v END) AS sensor_acoustic_roll3,
    coalesce(gnss_horizontal_mm, CASE WHEN pv_gnss_horizontal_mm IS NOT NULL AND nv_gnss_horizontal_mm IS NOT NULL THEN (nv_gnss_horizontal_mm.v - pv_gnss_horizontal_mm.v) / (nv_gnss_horizontal_mm.p - pv_gnss_horizontal_mm.p) * (p - pv_gnss_horizontal_mm.p) + pv_gnss_horizontal_mm.v WHEN pv_gnss_horizontal_mm IS NOT NULL THEN pv_gnss_horizontal_mm.v ELSE nv_gnss_horizontal_mm.v END) AS gnss_horizontal_mm,
    coalesce(gnss_vertical_mm, CASE WHEN pv_gnss_vertical_mm IS NOT NULL AND nv_gnss_vertical_mm IS NOT NULL THEN (nv_gnss_vertical_mm.v - pv_gnss_vertical_mm.v) / (nv_gnss_vertical_mm.p - pv_gnss_vertical_mm.p) * (p - pv_gnss_vertical_mm.p) + pv_gnss_vertical_mm.v WHEN pv_gnss_vertical_mm IS NOT NULL THEN pv_gnss_vertical_mm.v ELSE nv_gnss_vertical_mm.v END) AS gnss_vertical_mm,
    coalesce(gnss_total_mm, CASE WHEN pv_gnss_total_mm IS NOT NULL AND nv_gnss_total_mm IS NOT NULL THEN (nv_gnss_total_mm.v - pv_gnss_total_mm.v) / (nv_gnss_total_mm.p - pv_gnss_total_mm.p) * (p - pv_gnss_total_mm.p) + pv_gnss_total_mm.v WHEN pv_gnss_total_mm IS NOT NULL THEN pv_gnss_total_mm.v ELSE nv_gnss_total_mm.v END) AS gnss_total_mm,
    coalesce(gnss_threshold_exceeded, CASE WHEN pv_gnss_threshold_exceeded IS NOT NULL AND nv_gnss_threshold_exceeded IS NOT NULL THEN (nv_gnss_threshold_exceeded.v - pv_gnss_threshold_exceeded.v) / (nv_gnss_threshold_exceeded.p - pv_gnss_threshold_exceeded.p) * (p - pv_gnss_threshold_exceeded.p) + pv_gnss_threshold_exceeded.v WHEN pv_gnss_threshold_exceeded IS NOT NULL THEN pv_gnss_threshold_exceeded.v ELSE nv_gnss_threshold_exceeded.v END) AS gnss_threshold_exceeded,
    coalesce(insar_los_disp_norm, CASE WHEN pv_insar_los_disp_norm IS NOT NULL AND nv_insar_los_disp_norm IS NOT NULL THEN (nv_insar_los_disp_norm.v - pv_insar_los_disp_norm.v) / (nv_insar_los_disp_norm.p - pv_insar_los_disp_norm.p) * (p - pv_insar_los_disp_norm.p) + pv_insar_los_disp_norm.v WHEN pv_insar_los_disp_norm IS NOT NULL THEN pv_insar_los_disp_norm.v ELSE nv_insar_los_disp_norm.v END) AS insar_los_disp_norm,
    coalesce(insar_abs_los_disp, CASE WHEN pv_insar_abs_los_disp IS NOT NULL AND nv_insar_abs_los_disp IS NOT NULL THEN (nv_insar_abs_los_disp.v - pv_insar_abs_los_disp.v) / (nv_insar_abs_los_disp.p - pv_insar_abs_los_disp.p) * (p - pv_insar_abs_los_disp.p) + pv_insar_abs_los_disp.v WHEN pv_insar_abs_los_disp IS NOT NULL THEN pv_insar_abs_los_disp.v ELSE nv_insar_abs_los_disp.v END) AS insar_abs_los_disp,
    coalesce(insar_threshold_exceeded, CASE WHEN pv_insar_threshold_exceeded IS NOT NULL AND nv_insar_threshold_exceeded IS NOT NULL THEN (nv_insar_threshold_exceeded.v - pv_insar_threshold_exceeded.v) / (nv_insar_threshold_exceeded.p - pv_insar_threshold_exceeded.p) * (p - pv_insar_threshold_exceeded.p) + pv_insar_threshold_exceeded.v WHEN pv_insar_threshold_exceeded IS NOT NULL THEN pv_insar_threshold_exceeded.v ELSE nv_insar_threshold_exceeded.v END) AS insar_threshold_exceeded
  FROM anear
)
