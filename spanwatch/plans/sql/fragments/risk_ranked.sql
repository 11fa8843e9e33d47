ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bridge_id ORDER BY anomaly_probability DESC, timestamp, record_id) AS INTEGER) AS rank
  FROM scored
)
