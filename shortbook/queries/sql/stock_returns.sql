-- Daily stock and index returns, and rolling volatility.
-- uses: market_index_load, price_panel
WITH index_returns AS (
    SELECT date, CASE WHEN adj_close > 0 AND lag(adj_close) OVER days > 0
        THEN adj_close / lag(adj_close) OVER days - 1 END AS index_return
    FROM market_index_load
    WINDOW days AS (ORDER BY date)
), own_returns AS (
    SELECT ticker, date, CASE WHEN adj_close > 0 AND lag(adj_close) OVER days > 0
        THEN adj_close / lag(adj_close) OVER days - 1 END AS stock_return
    FROM price_panel
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, stock_return, index_return, stock_return - index_return AS excess_return,
    CASE WHEN count(stock_return) OVER recent = 20 THEN stddev_samp(stock_return) OVER recent END AS volatility_20
FROM own_returns JOIN index_returns USING (date)
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
