WITH {{clean_telemetry}},
{{stand_in}},
flagged AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bridge_id ORDER BY anomaly_probability DESC, timestamp, record_id) AS INTEGER) AS rank
  FROM scored WHERE anomaly = 1
)
SELECT bridge_id, record_id, rank, timestamp, anomaly_probability, Vibration_Anomaly_Location, Localized_Strain_Hotspot,
  Deflection_mm, Displacement_mm, Vibration_ms2, Probability_of_Failure_PoF, Structural_Health_Index_SHI
FROM flagged WHERE rank <= 350
