-- Indicator bundle over complete bars of the modelling period; incomplete rows dropped.
WITH bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM prices
  WHERE open IS NOT NULL AND NOT isnan(open)
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
    AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
    AND date BETWEEN DATE '2010-01-01' AND DATE '2024-01-09'
), d AS (
  SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff FROM bars
), gl AS (
  SELECT *, CASE WHEN diff > 0 THEN diff ELSE 0.0 END AS gain,
            CASE WHEN diff < 0 THEN -diff ELSE 0.0 END AS loss FROM d
), w1 AS (
  SELECT symbol, date, open, high, low, close, volume,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l,
         CASE WHEN count(close) OVER w20 = 20 THEN CASE WHEN max(close) OVER w20 = min(close) OVER w20 THEN max(close) OVER w20 ELSE avg(close) OVER w20 END END AS sma_20,
         CASE WHEN count(close) OVER w20 = 20 THEN CASE WHEN max(close) OVER w20 = min(close) OVER w20 THEN 0.0 ELSE stddev_samp(close) OVER w20 END END AS std_20,
         list_reduce(list(close) OVER wall, lambda acc, x: (1 - 2.0 / 13) * acc + (2.0 / 13) * x)
         - list_reduce(list(close) OVER wall, lambda acc, x: (1 - 2.0 / 27) * acc + (2.0 / 27) * x) AS macd
  FROM gl
  WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         wall AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), w2 AS (
  SELECT *,
         CASE WHEN g + l = 0 THEN NULL ELSE 100 * g / (g + l) END AS rsi,
         list_reduce(list(macd) OVER wall, lambda acc, x: (1 - 2.0 / 10) * acc + (2.0 / 10) * x) AS signal_line
  FROM w1
  WINDOW wall AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, open, high, low, close, volume, rsi, macd, signal_line, sma_20,
       sma_20 + 2 * std_20 AS upper_bollinger, sma_20 - 2 * std_20 AS lower_bollinger
FROM w2
WHERE rsi IS NOT NULL AND macd IS NOT NULL AND signal_line IS NOT NULL
  AND sma_20 IS NOT NULL AND std_20 IS NOT NULL
