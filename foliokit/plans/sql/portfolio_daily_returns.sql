-- Daily returns of covered fixed-weight model portfolios on their complete dates.
WITH prices AS (
  SELECT symbol, trade_date, close
  FROM (SELECT symbol, trade_date, close,
               row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) AS rn
        FROM daily_bars
        WHERE trade_date >= DATE '2016-03-10' AND trade_date < DATE '2026-04-17')
  WHERE rn = 1 AND close IS NOT NULL AND NOT isnan(close)),
good AS (
  SELECT * FROM model_portfolios
  WHERE len(symbols) = len(weights)
    AND len(list_filter(symbols, lambda x: x IS NULL)) = 0
    AND len(list_filter(weights, lambda x: x IS NULL)) = 0
    AND len(list_distinct(symbols)) = len(symbols)),
alloc AS (
  SELECT portfolio_id, unnest(symbols) AS symbol, unnest(weights) AS weight FROM good),
nsym AS (SELECT portfolio_id, count(*) AS n FROM alloc GROUP BY 1),
covered AS (
  SELECT a.portfolio_id FROM alloc a
  GROUP BY 1
  HAVING count(*) = count(*) FILTER (WHERE a.symbol IN (SELECT symbol FROM prices))),
panel AS (
  SELECT a.portfolio_id, a.symbol, a.weight, p.trade_date, p.close
  FROM alloc a JOIN prices p USING (symbol)
  WHERE a.portfolio_id IN (SELECT portfolio_id FROM covered)),
complete AS (
  SELECT panel.* FROM panel JOIN nsym USING (portfolio_id)
  WHERE (SELECT count(*) FROM panel p2
         WHERE p2.portfolio_id = panel.portfolio_id AND p2.trade_date = panel.trade_date) = nsym.n),
legs AS (
  SELECT portfolio_id, trade_date, weight,
         close / lag(close) OVER (PARTITION BY portfolio_id, symbol ORDER BY trade_date) - 1 AS r
  FROM complete)
SELECT portfolio_id, trade_date, sum(weight * r) AS ret
FROM legs WHERE r IS NOT NULL
GROUP BY 1, 2
