-- Missing closes per symbol on the aligned calendar, before and after the forward fill.
WITH r AS (
  SELECT * FROM prices WHERE date >= DATE '2010-01-01' AND date < DATE '2024-01-09'
), cal AS (SELECT DISTINCT date FROM r),
syms AS (SELECT DISTINCT symbol FROM r),
vals AS (
  SELECT symbol, date, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
  FROM r GROUP BY symbol, date
), grid AS (
  SELECT s.symbol, c.date, v.close
  FROM syms s CROSS JOIN cal c
  LEFT JOIN vals v ON v.symbol = s.symbol AND v.date = c.date
), filled AS (
  SELECT symbol, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM grid
)
SELECT symbol, count(*) FILTER (WHERE close IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE close_filled IS NULL) AS missing_after_fill
FROM filled GROUP BY symbol
