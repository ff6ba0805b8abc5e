-- First date, last date and count of complete bars per symbol in the modelling period.
WITH bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM prices
  WHERE open IS NOT NULL AND NOT isnan(open)
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
    AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM bars WHERE date BETWEEN DATE '2010-01-01' AND DATE '2024-01-09'
GROUP BY symbol
