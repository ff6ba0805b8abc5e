-- Missing values per symbol and field on the aligned grid, before and after filling.
WITH r AS (
  SELECT * FROM prices WHERE date >= DATE '2010-01-01' AND date < DATE '2024-01-09'
), cal AS (SELECT DISTINCT date FROM r),
syms AS (SELECT DISTINCT symbol FROM r),
vals AS (
  SELECT symbol, date,
         max(CASE WHEN isnan(open) THEN NULL ELSE open END) AS open,
         max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high,
         max(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low,
         max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close,
         max(volume) AS volume
  FROM r GROUP BY symbol, date
), grid AS (
  SELECT s.symbol, c.date, v.open, v.high, v.low, v.close, v.volume
  FROM syms s CROSS JOIN cal c
  LEFT JOIN vals v ON v.symbol = s.symbol AND v.date = c.date
), long AS (
  SELECT symbol, date, 'open' AS field, open AS v FROM grid
  UNION ALL SELECT symbol, date, 'high', high FROM grid
  UNION ALL SELECT symbol, date, 'low', low FROM grid
  UNION ALL SELECT symbol, date, 'close', close FROM grid
  UNION ALL SELECT symbol, date, 'volume', CAST(volume AS DOUBLE) FROM grid
), filled AS (
  SELECT symbol, field, v,
         last_value(v IGNORE NULLS) OVER (PARTITION BY symbol, field ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM long
)
SELECT symbol, field,
       count(*) FILTER (WHERE v IS NULL) AS missing,
       count(*) FILTER (WHERE f IS NULL) AS missing_after_fill,
       count(*) FILTER (WHERE f IS NULL) > 0 AS any_left
FROM filled GROUP BY symbol, field
