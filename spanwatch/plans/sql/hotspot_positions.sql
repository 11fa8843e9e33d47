WITH {{clean_telemetry}},
{{stand_in}},
{{risk_ranked}},
top AS (
  SELECT *, count(*) OVER b AS k, count(Simulated_Localized_Stress_Index) OVER b AS n_s,
    min(Simulated_Localized_Stress_Index) OVER b AS s_lo, max(Simulated_Localized_Stress_Index) OVER b AS s_hi,
    translate(coalesce(Vibration_Anomaly_Location, 'Deck'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loc
  FROM ranked WHERE rank <= 180
  WINDOW b AS (PARTITION BY bridge_id)
),
placed AS (
  SELECT *,
    70 + 860 * CASE WHEN n_s > 0 THEN (Simulated_Localized_Stress_Index - s_lo) / (s_hi - s_lo + 1e-9)
                    WHEN k = 1 THEN 0.05 ELSE 0.05 + 0.9 * (rank - 1) / (k - 1) END AS x0,
    contains(loc, 'cable') AS is_cable, contains(loc, 'pier') AS is_pier,
    sum(CASE WHEN contains(loc, 'cable') THEN 1 ELSE 0 END) OVER (PARTITION BY bridge_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cable_no
  FROM top
)
SELECT bridge_id, record_id, rank,
  CASE WHEN is_pier THEN (CASE WHEN x0 < 500 THEN 250.0 ELSE 750.0 END) ELSE x0 END AS x,
  CASE WHEN is_cable THEN (CASE WHEN cable_no % 2 = 1 THEN -19.0 ELSE 19.0 END) ELSE 0.0 END AS y,
  CASE WHEN is_pier THEN 7.0 WHEN is_cable THEN 52.0 ELSE 20.0 END AS z,
  CASE WHEN is_pier THEN 7.0 WHEN is_cable THEN 52.0 ELSE 20.0 END + 10 + 48 * least(greatest(anomaly_probability, 0.0), 1.0) AS z_top
FROM placed
