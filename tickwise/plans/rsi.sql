-- 14-bar RSI from plain means; a missing first change keeps the window incomplete.
WITH bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM prices
  WHERE open IS NOT NULL AND NOT isnan(open)
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
    AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
), d AS (
  SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff FROM bars
), gl AS (
  SELECT symbol, date, close, CASE WHEN diff IS NULL THEN NULL WHEN diff > 0 THEN diff ELSE 0.0 END AS gain, CASE WHEN diff IS NULL THEN NULL WHEN diff < 0 THEN -diff ELSE 0.0 END AS loss FROM d
), m AS (
  SELECT symbol, date, close,
         CASE WHEN count(gain) OVER w = 14 THEN avg(gain) OVER w END AS g,
         CASE WHEN count(gain) OVER w = 14 THEN avg(loss) OVER w END AS l
  FROM gl
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close, CASE WHEN g + l = 0 THEN NULL ELSE 100 * g / (g + l) END AS rsi
FROM m
