-- RSI, band and MACD labels per symbol-day of the technical analysis.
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
  SELECT symbol, date,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM grid
), d AS (
  SELECT *, lag(c) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM filled
), gl AS (
  SELECT *, c - prev AS diff,
         CASE WHEN c - prev IS NULL THEN NULL WHEN c - prev > 0 THEN c - prev ELSE 0.0 END AS gain,
         CASE WHEN c - prev IS NULL THEN NULL WHEN c - prev < 0 THEN prev - c ELSE 0.0 END AS loss
  FROM d
), w1 AS (
  SELECT symbol, date, c,
         CASE WHEN prev IS NULL OR prev = 0 OR c IS NULL THEN NULL ELSE c / prev - 1 END AS daily_return,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l,
         CASE WHEN count(c) OVER w20 = 20 THEN CASE WHEN max(c) OVER w20 = min(c) OVER w20 THEN max(c) OVER w20 ELSE avg(c) OVER w20 END END AS sma_20,
         CASE WHEN count(c) OVER w20 = 20 THEN CASE WHEN max(c) OVER w20 = min(c) OVER w20 THEN 0.0 ELSE stddev_samp(c) OVER w20 END END AS std_20,
         CASE WHEN c IS NULL THEN NULL ELSE
           list_reduce(list_filter(list(c) OVER wall, lambda x: x IS NOT NULL),
                       lambda acc, x: (1 - 2.0 / 13) * acc + (2.0 / 13) * x)
           - list_reduce(list_filter(list(c) OVER wall, lambda x: x IS NOT NULL),
                         lambda acc, x: (1 - 2.0 / 27) * acc + (2.0 / 27) * x) END AS macd
  FROM gl
  WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         wall AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ta AS (
  SELECT symbol, date, c AS close, daily_return, sma_20,
         sma_20 + 2 * std_20 AS upper_bollinger, sma_20 - 2 * std_20 AS lower_bollinger,
         CASE WHEN g + l = 0 THEN NULL ELSE 100 * g / (g + l) END AS rsi,
         macd,
         CASE WHEN macd IS NULL THEN NULL ELSE
           list_reduce(list_filter(list(macd) OVER wall, lambda x: x IS NOT NULL),
                       lambda acc, x: (1 - 2.0 / 10) * acc + (2.0 / 10) * x) END AS signal_line
  FROM w1
  WINDOW wall AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), sig AS (
  SELECT symbol, date, close, rsi, upper_bollinger, lower_bollinger, macd, signal_line,
         CASE WHEN rsi IS NULL THEN NULL WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold'
              ELSE 'neutral' END AS rsi_signal,
         CASE WHEN close IS NULL OR upper_bollinger IS NULL OR lower_bollinger IS NULL THEN NULL
              WHEN close > upper_bollinger THEN 'above' WHEN close < lower_bollinger THEN 'below'
              ELSE 'within' END AS band_signal,
         CASE WHEN macd IS NULL OR signal_line IS NULL THEN NULL WHEN macd > signal_line THEN 'above'
              WHEN macd < signal_line THEN 'below' ELSE 'equal' END AS macd_signal
  FROM ta
)
SELECT * FROM sig
