-- The disclosed stocks' prices on every trading day from their first bar.
-- uses: ticker_prices, market_index_load
WITH starts AS (
    SELECT ticker, min(date) AS first_date FROM ticker_prices SEMI JOIN market_index_load USING (date) GROUP BY ticker
), grid AS (
    SELECT ticker, date
    FROM starts
    JOIN (SELECT date FROM market_index_load) ON date >= first_date
)
SELECT date, high, low, open, close, volume,
    last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS adj_close, ticker
FROM grid LEFT JOIN ticker_prices USING (ticker, date)
