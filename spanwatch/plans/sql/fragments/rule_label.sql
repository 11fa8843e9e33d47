labelled AS (
  SELECT *,
    CASE WHEN coalesce(Maintenance_Alert, 0) > 0
           OR coalesce(Anomaly_Detection_Score, 0) >= 0.8
           OR coalesce(Probability_of_Failure_PoF, 0) >= 0.12
           OR (coalesce(Flood_Event_Flag, 0) > 0 AND coalesce(High_Winds_Storms, 0) > 0)
         THEN 1 ELSE 0 END AS label
  FROM clean
)
