-- The bars at least ten times as high as both neighbours.
-- uses: ticker_prices
SELECT ticker, date, adj_close, lag(adj_close) OVER days AS previous_close, lead(adj_close) OVER days AS next_close
FROM ticker_prices
WHERE adj_close > 0
WINDOW days AS (PARTITION BY ticker ORDER BY date)
QUALIFY adj_close >= 10 * previous_close AND adj_close >= 10 * next_close
