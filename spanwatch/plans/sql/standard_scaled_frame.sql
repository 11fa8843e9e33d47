WITH {{gnss_displacement}},
{{insar_normalized}},
{{sensor_features}},
{{fused_displacement}},
{{aligned_frame}}
SELECT bridge_id, fix_id, timestamp,
    CASE WHEN gnss_dz_mm IS NULL THEN NULL WHEN stddev_pop(gnss_dz_mm) OVER b = 0 THEN 0.0 ELSE (gnss_dz_mm - avg(gnss_dz_mm) OVER b) / stddev_pop(gnss_dz_mm) OVER b END AS gnss_dz_mm,
    CASE WHEN los_disp_norm IS NULL THEN NULL WHEN stddev_pop(los_disp_norm) OVER b = 0 THEN 0.0 ELSE (los_disp_norm - avg(los_disp_norm) OVER b) / stddev_pop(los_disp_norm) OVER b END AS los_disp_norm,
    CASE WHEN fused_disp IS NULL THEN NULL WHEN stddev_pop(fused_disp) OVER b = 0 THEN 0.0 ELSE (fused_disp - avg(fused_disp) OVER b) / stddev_pop(fused_disp) OVER b END AS fused_disp,
    CASE WHEN sensor_temperature_c IS NULL THEN NULL WHEN stddev_pop(sensor_temperature_c) OVER b = 0 THEN 0.0 ELSE (sensor_temperature_c - avg(sensor_temperature_c) OVER b) / stddev_pop(sensor_temperature_c) OVER b END AS sensor_temperature_c,
    CASE WHEN sensor_humidity_pct IS NULL THEN NULL WHEN stddev_pop(sensor_humidity_pct) OVER b = 0 THEN 0.0 ELSE (sensor_humidity_pct - avg(sensor_humidity_pct) OVER b) / stddev_pop(sensor_humidity_pct) OVER b END AS sensor_humidity_pct,
    CASE WHEN sensor_vibration_rms IS NULL THEN NULL WHEN stddev_pop(sensor_vibration_rms) OVER b = 0 THEN 0.0 ELSE (sensor_vibration_rms - avg(sensor_vibration_rms) OVER b) / stddev_pop(sensor_vibration_rms) OVER b END AS sensor_vibration_rms,
    CASE WHEN sensor_strain_ue IS NULL THEN NULL WHEN stddev_pop(sensor_strain_ue) OVER b = 0 THEN 0.0 ELSE (sensor_strain_ue - avg(sensor_strain_ue) OVER b) / stddev_pop(sensor_strain_ue) OVER b END AS sensor_strain_ue,
    CASE WHEN sensor_tilt_x_deg IS NULL THEN NULL WHEN stddev_pop(sensor_tilt_x_deg) OVER b = 0 THEN 0.0 ELSE (sensor_tilt_x_deg - avg(sensor_tilt_x_deg) OVER b) / stddev_pop(sensor_tilt_x_deg) OVER b END AS sensor_tilt_x_deg,
    CASE WHEN sensor_tilt_y_deg IS NULL THEN NULL WHEN stddev_pop(sensor_tilt_y_deg) OVER b = 0 THEN 0.0 ELSE (sensor_tilt_y_deg - avg(sensor_tilt_y_deg) OVER b) / stddev_pop(sensor_tilt_y_deg) OVER b END AS sensor_tilt_y_deg,
    CASE WHEN sensor_acoustic_db IS NULL THEN NULL WHEN stddev_pop(sensor_acoustic_db) OVER b = 0 THEN 0.0 ELSE (sensor_acoustic_db - avg(sensor_acoustic_db) OVER b) / stddev_pop(sensor_acoustic_db) OVER b END AS sensor_acoustic_db,
    CASE WHEN sensor_vibration_rms_roll3 IS NULL THEN NULL WHEN stddev_pop(sensor_vibration_rms_roll3) OVER b = 0 THEN 0.0 ELSE (sensor_vibration_rms_roll3 - avg(sensor_vibration_rms_roll3) OVER b) / stddev_pop(sensor_vibration_rms_roll3) OVER b END AS sensor_vibration_rms_roll3,
    CASE WHEN sensor_strain_gradient IS NULL THEN NULL WHEN stddev_pop(sensor_strain_gradient) OVER b = 0 THEN 0.0 ELSE (sensor_strain_gradient - avg(sensor_strain_gradient) OVER b) / stddev_pop(sensor_strain_gradient) OVER b END AS sensor_strain_gradient,
    CASE WHEN sensor_acoustic_roll3 IS NULL THEN NULL WHEN stddev_pop(sensor_acoustic_roll3) OVER b = 0 THEN 0.0 ELSE (sensor_acoustic_roll3 - avg(sensor_acoustic_roll3) OVER b) / stddev_pop(sensor_acoustic_roll3) OVER b END AS sensor_acoustic_roll3,
    CASE WHEN gnss_horizontal_mm IS NULL THEN NULL WHEN stddev_pop(gnss_horizontal_mm) OVER b = 0 THEN 0.0 ELSE (gnss_horizontal_mm - avg(gnss_horizontal_mm) OVER b) / stddev_pop(gnss_horizontal_mm) OVER b END AS gnss_horizontal_mm,
    CASE WHEN gnss_vertical_mm IS NULL THEN NULL WHEN stddev_pop(gnss_vertical_mm) OVER b = 0 THEN 0.0 ELSE (gnss_vertical_mm - avg(gnss_vertical_mm) OVER b) / stddev_pop(gnss_vertical_mm) OVER b END AS gnss_vertical_mm,
    CASE WHEN gnss_total_mm IS NULL THEN NULL WHEN stddev_pop(gnss_total_mm) OVER b = 0 THEN 0.0 ELSE (gnss_total_mm - avg(gnss_total_mm) OVER b) / stddev_pop(gnss_total_mm) OVER b END AS gnss_total_mm,
    CASE WHEN gnss_threshold_exceeded IS NULL THEN NULL WHEN stddev_pop(gnss_threshold_exceeded) OVER b = 0 THEN 0.0 ELSE (gnss_threshold_exceeded - avg(gnss_threshold_exceeded) OVER b) / stddev_pop(gnss_threshold_exceeded) OVER b END AS gnss_threshold_exceeded,
    CASE WHEN insar_los_disp_norm IS NULL THEN NULL WHEN stddev_pop(insar_los_disp_norm) OVER b = 0 THEN 0.0 ELSE (insar_los_disp_norm - avg(insar_los_disp_norm) OVER b) / stddev_pop(insar_los_disp_norm) OVER b END AS insar_los_disp_norm,
    CASE WHEN insar_abs_los_disp IS NULL THEN NULL WHEN stddev_pop(insar_abs_los_disp) OVER b = 0 THEN 0.0 ELSE (insar_abs_los_disp - avg(insar_abs_los_disp) OVER b) / stddev_pop(insar_abs_los_disp) OVER b END AS insar_abs_los_disp,
    CASE WHEN insar_threshold_exceeded IS NULL THEN NULL WHEN stddev_pop(insar_threshold_exceeded) OVER b = 0 THEN 0.0 ELSE (insar_threshold_exceeded - avg(insar_threshold_exceeded) OVER b) / stddev_pop(insar_threshold_exceeded) OVER b END AS insar_threshold_exceeded
FROM aligned
WINDOW b AS (PARTITION BY bridge_id)
