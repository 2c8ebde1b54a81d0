-- The trading calendar, numbered.
-- uses: market_index_load
SELECT date, row_number() OVER (ORDER BY date) AS day_number FROM market_index_load
