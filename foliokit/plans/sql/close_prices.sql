-- Current close per (symbol, trade_date): the latest delivery wins, unusable closes drop the date.
SELECT symbol, trade_date, close
FROM (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) AS rn
      FROM daily_bars)
WHERE rn = 1 AND close IS NOT NULL AND NOT isnan(close)
