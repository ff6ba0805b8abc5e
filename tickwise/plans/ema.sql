-- Recursive exponential averages of close, spans 12 and 26, seeded with the first close.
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
       list_reduce(list(close) OVER w, lambda acc, x: (1 - 2.0 / 13) * acc + (2.0 / 13) * x) AS ema_12,
       list_reduce(list(close) OVER w, lambda acc, x: (1 - 2.0 / 27) * acc + (2.0 / 27) * x) AS ema_26
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
