WITH rows_per AS (SELECT bridge_id, count(*) AS n_rows FROM telemetry GROUP BY bridge_id),
recs AS (
  SELECT bridge_id, record_id, received_at,
    CASE WHEN regexp_matches(Timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN try_strptime(replace(Timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN Strain_microstrain IS NULL OR isnan(Strain_microstrain) THEN 1 ELSE 0 END + CASE WHEN Deflection_mm IS NULL OR isnan(Deflection_mm) THEN 1 ELSE 0 END + CASE WHEN Vibration_ms2 IS NULL OR isnan(Vibration_ms2) THEN 1 ELSE 0 END + CASE WHEN Tilt_deg IS NULL OR isnan(Tilt_deg) THEN 1 ELSE 0 END + CASE WHEN Displacement_mm IS NULL OR isnan(Displacement_mm) THEN 1 ELSE 0 END + CASE WHEN Crack_Propagation_mm IS NULL OR isnan(Crack_Propagation_mm) THEN 1 ELSE 0 END + CASE WHEN Cable_Member_Tension_kN IS NULL OR isnan(Cable_Member_Tension_kN) THEN 1 ELSE 0 END + CASE WHEN Bearing_Joint_Forces_kN IS NULL OR isnan(Bearing_Joint_Forces_kN) THEN 1 ELSE 0 END + CASE WHEN Modal_Frequency_Hz IS NULL OR isnan(Modal_Frequency_Hz) THEN 1 ELSE 0 END + CASE WHEN Structural_Health_Index_SHI IS NULL OR isnan(Structural_Health_Index_SHI) THEN 1 ELSE 0 END + CASE WHEN Probability_of_Failure_PoF IS NULL OR isnan(Probability_of_Failure_PoF) THEN 1 ELSE 0 END + CASE WHEN Acoustic_Emissions_levels IS NULL OR isnan(Acoustic_Emissions_levels) THEN 1 ELSE 0 END + CASE WHEN Vehicle_Load_tons IS NULL OR isnan(Vehicle_Load_tons) THEN 1 ELSE 0 END + CASE WHEN Traffic_Volume_vph IS NULL OR isnan(Traffic_Volume_vph) THEN 1 ELSE 0 END + CASE WHEN Dynamic_Load_Distribution_percent IS NULL OR isnan(Dynamic_Load_Distribution_percent) THEN 1 ELSE 0 END + CASE WHEN Simulated_Localized_Stress_Index IS NULL OR isnan(Simulated_Localized_Stress_Index) THEN 1 ELSE 0 END AS nulls
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS copy_no FROM telemetry) WHERE copy_no = 1
),
per AS (
  SELECT bridge_id, count(*) AS n_distinct,
    count(*) FILTER (WHERE ts IS NULL) AS bad_time_records,
    count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 24 HOUR) AS late_records,
    sum(nulls) AS null_signal_values
  FROM recs GROUP BY bridge_id
)
SELECT r.bridge_id, r.n_rows AS rows, r.n_rows - p.n_distinct AS repeated_rows, p.bad_time_records, p.late_records,
  CAST(p.null_signal_values AS BIGINT) AS null_signal_values
FROM rows_per r JOIN per p ON r.bridge_id IS NOT DISTINCT FROM p.bridge_id
