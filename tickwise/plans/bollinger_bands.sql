-- 20-bar Bollinger bands over complete bars.
WITH bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM prices
  WHERE open IS NOT NULL AND NOT isnan(open)
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
    AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
), s AS (
  SELECT symbol, date, close,
         CASE WHEN count(close) OVER w = 20 THEN CASE WHEN max(close) OVER w = min(close) OVER w THEN max(close) OVER w ELSE avg(close) OVER w END END AS sma_20,
         CASE WHEN count(close) OVER w = 20 THEN CASE WHEN max(close) OVER w = min(close) OVER w THEN 0.0 ELSE stddev_samp(close) OVER w END END AS std_20
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close, sma_20,
       sma_20 + 2 * std_20 AS upper_bollinger, sma_20 - 2 * std_20 AS lower_bollinger
FROM s
