-- Bars whose five values are all present (doubles not NaN); copies kept.
SELECT symbol, date, open, high, low, close, volume
FROM prices
WHERE open IS NOT NULL AND NOT isnan(open)
  AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low)
  AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL
