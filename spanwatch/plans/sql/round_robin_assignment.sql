WITH {{clean_telemetry}},
numbered AS (SELECT record_id, timestamp, row_number() OVER (ORDER BY timestamp, record_id) - 1 AS i FROM clean),
reg AS (SELECT bridge_id, bridge_name, row_number() OVER (ORDER BY bridge_id) - 1 AS j, count(*) OVER () AS n FROM bridge_registry)
SELECT n.record_id, n.timestamp, r.bridge_id AS assigned_bridge_id, r.bridge_name
FROM numbered n JOIN reg r ON r.j = n.i % r.n
