-- The stored prices after upserting the current bars.
-- uses: current_bars, stored_prices, market_index_load
WITH source AS (
    SELECT *
    FROM current_bars SEMI JOIN stored_prices USING (ticker) SEMI JOIN market_index_load USING (date)
    WHERE adj_close IS NOT NULL
), changed AS (
    FROM source EXCEPT FROM stored_prices
)
SELECT changed.*, if(s.adj_close IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN stored_prices s USING (ticker, date)
UNION ALL
SELECT *, 'kept' FROM stored_prices ANTI JOIN changed USING (ticker, date)
