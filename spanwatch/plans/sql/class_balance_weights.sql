WITH {{clean_telemetry}},
{{rule_label}}
SELECT label, count(*) AS records, (SELECT count(*) FROM labelled) / (count(*) OVER () * count(*)) AS weight
FROM labelled GROUP BY label
