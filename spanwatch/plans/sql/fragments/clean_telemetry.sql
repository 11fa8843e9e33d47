clean AS (
  -- one row per record_id with a bridge and a real event time; NaN read as null
  SELECT
    record_id,
    bridge_id,
    event_time AS timestamp,
    received_at,
    CASE WHEN isnan(Strain_microstrain) THEN NULL ELSE Strain_microstrain END AS Strain_microstrain,
    CASE WHEN isnan(Deflection_mm) THEN NULL ELSE Deflection_mm END AS Deflection_mm,
    CASE WHEN isnan(Vibration_ms2) THEN NULL ELSE Vibration_ms2 END AS Vibration_ms2,
    CASE WHEN isnan(Tilt_deg) THEN NULL ELSE Tilt_deg END AS Tilt_deg,
    CASE WHEN isnan(Displacement_mm) THEN NULL ELSE Displacement_mm END AS Displacement_mm,
    CASE WHEN isnan(Crack_Propagation_mm) THEN NULL ELSE Crack_Propagation_mm END AS Crack_Propagation_mm,
    CASE WHEN isnan(Cable_Member_Tension_kN) THEN NULL ELSE Cable_Member_Tension_kN END AS Cable_Member_Tension_kN,
    CASE WHEN isnan(Bearing_Joint_Forces_kN) THEN NULL ELSE Bearing_Joint_Forces_kN END AS Bearing_Joint_Forces_kN,
    CASE WHEN isnan(Modal_Frequency_Hz) THEN NULL ELSE Modal_Frequency_Hz END AS Modal_Frequency_Hz,
    CASE WHEN isnan(Structural_Health_Index_SHI) THEN NULL ELSE Structural_Health_Index_SHI END AS Structural_Health_Index_SHI,
    CASE WHEN isnan(Probability_of_Failure_PoF) THEN NULL ELSE Probability_of_Failure_PoF END AS Probability_of_Failure_PoF,
    CASE WHEN isnan(Acoustic_Emissions_levels) THEN NULL ELSE Acoustic_Emissions_levels END AS Acoustic_Emissions_levels,
    CASE WHEN isnan(Vehicle_Load_tons) THEN NULL ELSE Vehicle_Load_tons END AS Vehicle_Load_tons,
    CASE WHEN isnan(Traffic_Volume_vph) THEN NULL ELSE Traffic_Volume_vph END AS Traffic_Volume_vph,
    CASE WHEN isnan(Dynamic_Load_Distribution_percent) THEN NULL ELSE Dynamic_Load_Distribution_percent END AS Dynamic_Load_Distribution_percent,
    CASE WHEN isnan(Simulated_Localized_Stress_Index) THEN NULL ELSE Simulated_Localized_Stress_Index END AS Simulated_Localized_Stress_Index,
    CASE WHEN isnan(Maintenance_Alert) THEN NULL ELSE Maintenance_Alert END AS Maintenance_Alert,
    CASE WHEN isnan(Anomaly_Detection_Score) THEN NULL ELSE Anomaly_Detection_Score END AS Anomaly_Detection_Score,
    CASE WHEN isnan(Flood_Event_Flag) THEN NULL ELSE Flood_Event_Flag END AS Flood_Event_Flag,
    CASE WHEN isnan(High_Winds_Storms) THEN NULL ELSE High_Winds_Storms END AS High_Winds_Storms,
    CASE WHEN isnan(SHI_Predicted_24h_Ahead) THEN NULL ELSE SHI_Predicted_24h_Ahead END AS SHI_Predicted_24h_Ahead,
    CASE WHEN isnan(SHI_Predicted_7d_Ahead) THEN NULL ELSE SHI_Predicted_7d_Ahead END AS SHI_Predicted_7d_Ahead,
    CASE WHEN isnan(SHI_Predicted_30d_Ahead) THEN NULL ELSE SHI_Predicted_30d_Ahead END AS SHI_Predicted_30d_Ahead,
    Vibration_Anomaly_Location,
    CASE WHEN isnan(Soil_Settlement_mm) THEN NULL ELSE Soil_Settlement_mm END AS Soil_Settlement_mm,
    CASE WHEN isnan(Temperature_C) THEN NULL ELSE Temperature_C END AS Temperature_C,
    CASE WHEN isnan(Humidity_percent) THEN NULL ELSE Humidity_percent END AS Humidity_percent,
    Localized_Strain_Hotspot,
    Bridge_Mood_Meter,
    CASE WHEN isnan(Estimated_Repair_Cost_USD_incremental) THEN NULL ELSE Estimated_Repair_Cost_USD_incremental END AS Estimated_Repair_Cost_USD_incremental,
    CASE WHEN isnan(Water_Level_m) THEN NULL ELSE Water_Level_m END AS Water_Level_m,
    CASE WHEN isnan(Simulated_Water_Flow_m3s) THEN NULL ELSE Simulated_Water_Flow_m3s END AS Simulated_Water_Flow_m3s
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(Timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
           THEN try_strptime(replace(Timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
      row_number() OVER (PARTITION BY record_id) AS copy_no
    FROM telemetry
  )
  WHERE copy_no = 1 AND bridge_id IS NOT NULL AND event_time IS NOT NULL
)
