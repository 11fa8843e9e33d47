WITH {{clean_telemetry}}
SELECT record_id, bridge_id, timestamp,
  Deflection_mm / (abs(Displacement_mm) + 1e-6) AS deflection_displacement_ratio,
  Vibration_ms2 * Strain_microstrain AS vibration_strain_coupling,
  Probability_of_Failure_PoF - Structural_Health_Index_SHI AS failure_health_gap
FROM clean
