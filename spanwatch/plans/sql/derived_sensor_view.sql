WITH {{clean_telemetry}}
SELECT record_id, bridge_id, timestamp, Strain_microstrain, Deflection_mm, Vibration_ms2, Tilt_deg, Temperature_C, Humidity_percent
FROM clean
