-- Every symbol of the period on every date on which any symbol has a bar.
WITH r AS (
  SELECT * FROM prices WHERE date >= DATE '2010-01-01' AND date < DATE '2024-01-09'
), cal AS (SELECT DISTINCT date FROM r),
syms AS (SELECT DISTINCT symbol FROM r),
vals AS (
  SELECT symbol, date, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
  FROM r GROUP BY symbol, date
)
SELECT s.symbol, c.date, v.close
FROM syms s CROSS JOIN cal c
LEFT JOIN vals v ON v.symbol = s.symbol AND v.date = c.date
