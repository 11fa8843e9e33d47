WITH {{clean_telemetry}},
{{rule_label}}
SELECT record_id, bridge_id, timestamp, label FROM labelled
