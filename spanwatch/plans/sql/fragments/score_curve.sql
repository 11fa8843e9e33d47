at_s AS (SELECT p AS s, sum(label) AS pos_at, count(*) AS n_at FROM ls GROUP BY p),
curve AS (
  SELECT s, pos_at, n_at - pos_at AS neg_at,
    sum(pos_at) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(n_at) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS predicted
  FROM at_s
),
totals AS (SELECT sum(label) AS P, count(*) - sum(label) AS N FROM ls)
