WITH {{clean_telemetry}}
SELECT 'Strain_microstrain' AS feature, quantile_cont(Strain_microstrain, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Deflection_mm' AS feature, quantile_cont(Deflection_mm, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Vibration_ms2' AS feature, quantile_cont(Vibration_ms2, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Tilt_deg' AS feature, quantile_cont(Tilt_deg, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Displacement_mm' AS feature, quantile_cont(Displacement_mm, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Crack_Propagation_mm' AS feature, quantile_cont(Crack_Propagation_mm, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Cable_Member_Tension_kN' AS feature, quantile_cont(Cable_Member_Tension_kN, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Bearing_Joint_Forces_kN' AS feature, quantile_cont(Bearing_Joint_Forces_kN, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Modal_Frequency_Hz' AS feature, quantile_cont(Modal_Frequency_Hz, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Structural_Health_Index_SHI' AS feature, quantile_cont(Structural_Health_Index_SHI, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Probability_of_Failure_PoF' AS feature, quantile_cont(Probability_of_Failure_PoF, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Acoustic_Emissions_levels' AS feature, quantile_cont(Acoustic_Emissions_levels, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Vehicle_Load_tons' AS feature, quantile_cont(Vehicle_Load_tons, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Traffic_Volume_vph' AS feature, quantile_cont(Traffic_Volume_vph, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Dynamic_Load_Distribution_percent' AS feature, quantile_cont(Dynamic_Load_Distribution_percent, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Simulated_Localized_Stress_Index' AS feature, quantile_cont(Simulated_Localized_Stress_Index, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Maintenance_Alert' AS feature, quantile_cont(Maintenance_Alert, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Anomaly_Detection_Score' AS feature, quantile_cont(Anomaly_Detection_Score, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Flood_Event_Flag' AS feature, quantile_cont(Flood_Event_Flag, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'High_Winds_Storms' AS feature, quantile_cont(High_Winds_Storms, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'SHI_Predicted_24h_Ahead' AS feature, quantile_cont(SHI_Predicted_24h_Ahead, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'SHI_Predicted_7d_Ahead' AS feature, quantile_cont(SHI_Predicted_7d_Ahead, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'SHI_Predicted_30d_Ahead' AS feature, quantile_cont(SHI_Predicted_30d_Ahead, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Soil_Settlement_mm' AS feature, quantile_cont(Soil_Settlement_mm, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Temperature_C' AS feature, quantile_cont(Temperature_C, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Humidity_percent' AS feature, quantile_cont(Humidity_percent, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Estimated_Repair_Cost_USD_incremental' AS feature, quantile_cont(Estimated_Repair_Cost_USD_incremental, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Water_Level_m' AS feature, quantile_cont(Water_Level_m, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Simulated_Water_Flow_m3s' AS feature, quantile_cont(Simulated_Water_Flow_m3s, 0.5) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value FROM clean
UNION ALL
SELECT 'Vibration_Anomaly_Location' AS feature, CAST(NULL AS DOUBLE) AS numeric_value, (SELECT v FROM (SELECT Vibration_Anomaly_Location AS v, count(*) AS n FROM clean WHERE Vibration_Anomaly_Location IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text_value
UNION ALL
SELECT 'Localized_Strain_Hotspot' AS feature, CAST(NULL AS DOUBLE) AS numeric_value, (SELECT v FROM (SELECT Localized_Strain_Hotspot AS v, count(*) AS n FROM clean WHERE Localized_Strain_Hotspot IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text_value
UNION ALL
SELECT 'Bridge_Mood_Meter' AS feature, CAST(NULL AS DOUBLE) AS numeric_value, (SELECT v FROM (SELECT Bridge_Mood_Meter AS v, count(*) AS n FROM clean WHERE Bridge_Mood_Meter IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text_value
