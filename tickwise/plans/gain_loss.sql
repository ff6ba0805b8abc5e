-- Gain and loss parts of each close-to-close change.
WITH bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM prices
  WHERE open IS NOT NULL AND NOT isnan(open)
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
    AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
), d AS (
  SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff FROM bars
)
SELECT symbol, date, diff,
       CASE WHEN diff IS NULL THEN NULL WHEN diff > 0 THEN diff ELSE 0.0 END AS gain,
       CASE WHEN diff IS NULL THEN NULL WHEN diff < 0 THEN -diff ELSE 0.0 END AS loss
FROM d
