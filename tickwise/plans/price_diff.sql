-- Change in close from each symbol's previous complete bar.
WITH bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM prices
  WHERE open IS NOT NULL AND NOT isnan(open)
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
    AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
)
SELECT symbol, date, close,
       close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff
FROM bars
