-- The price history of an update's new securities, without the days that their tickers already have.
-- uses: current_bars, new_issuers, market_index_load, price_panel_update
WITH bars AS (
    SELECT * FROM current_bars SEMI JOIN new_issuers USING (ticker) SEMI JOIN market_index_load USING (date)
), history AS (
    SELECT date, high, low, open, close, volume,
        last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS adj_close, ticker
    FROM (SELECT ticker, min(date) AS first_date FROM bars GROUP BY ticker)
    JOIN (SELECT date FROM market_index_load) ON date >= first_date
    LEFT JOIN bars USING (ticker, date)
)
SELECT *
FROM history
ANTI JOIN price_panel_update USING (ticker, date)
ANTI JOIN (SELECT ticker, bar_date AS date FROM stored_stocks) USING (ticker, date)
