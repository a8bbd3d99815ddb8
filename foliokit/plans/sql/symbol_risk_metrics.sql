-- Per-symbol return and risk metrics over the backtest window 2016-03-10 .. 2026-04-16.
WITH prices AS (
  SELECT symbol, trade_date, close
  FROM (SELECT symbol, trade_date, close,
               row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) AS rn
        FROM daily_bars
        WHERE trade_date >= DATE '2016-03-10' AND trade_date < DATE '2026-04-17')
  WHERE rn = 1 AND close IS NOT NULL AND NOT isnan(close)),
rets AS (
  SELECT symbol, trade_date,
         close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS ret
  FROM prices),
s AS (
  SELECT symbol, trade_date, ret,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn_desc,
         product(1 + ret) OVER (PARTITION BY symbol ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
  FROM rets WHERE ret IS NOT NULL),
d AS (
  SELECT *, growth / max(growth) OVER (PARTITION BY symbol ORDER BY trade_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM s),
agg AS (
  SELECT symbol, count(*) AS n_obs,
         CASE WHEN count(*) FILTER (WHERE rn_desc <= 252) >= 11
              THEN product(1 + ret) FILTER (WHERE rn_desc <= 252) - 1 END AS ret_1y,
         pow(product(1 + ret), 252.0 / count(*)) - 1 AS cagr,
         CASE WHEN count(*) >= 2 THEN stddev_samp(ret) * sqrt(252) END AS volatility,
         min(dd) AS max_dd,
         min(dd) FILTER (WHERE trade_date < DATE '2020-02-15'
                            OR trade_date > DATE '2020-05-15') AS max_dd_ex
  FROM d GROUP BY symbol)
SELECT a.symbol, a.n_obs, a.ret_1y, a.cagr, a.volatility,
       CASE WHEN a.volatility <> 0 THEN (a.cagr - 0.03) / a.volatility END AS sharpe,
       a.max_dd,
       (SELECT min(trade_date) FROM d WHERE d.symbol = a.symbol AND d.dd = a.max_dd) AS max_dd_date,
       a.max_dd_ex
FROM agg a
