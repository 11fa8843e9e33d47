WITH {{clean_telemetry}}
SELECT * FROM clean
