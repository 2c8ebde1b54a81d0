-- The summary of the warehouse after an update.
-- uses: stored_prices, price_panel_update, backfill_new_issuers, market_index_load, clean_update
-- uses: new_holders, updated_positions, new_issuers, daily_stats_refresh, table_names
WITH stocks AS (
    FROM stored_prices UNION ALL FROM price_panel_update UNION ALL FROM backfill_new_issuers
), markets AS (
    FROM market_index_load WHERE date > (SELECT max(position_date) FROM stored_positions)
), stored(table_name, is_row, date, value) AS (
    SELECT 'records', 1, date, position FROM clean_update
    UNION ALL SELECT 'holders', 1, NULL, NULL FROM stored_holders
    UNION ALL SELECT 'holders', 1, NULL, NULL FROM new_holders
    UNION ALL SELECT 'positions', 1, date, position FROM updated_positions
    UNION ALL SELECT 'issuers', 1, NULL, NULL FROM stored_issuers
    UNION ALL SELECT 'issuers', 1, NULL, NULL FROM new_issuers
    UNION ALL SELECT 'stocks', 1, date, adj_close FROM stocks WHERE adj_close IS NOT NULL
    UNION ALL SELECT 'markets', 1, date, adj_close FROM markets WHERE adj_close IS NOT NULL
    UNION ALL SELECT 'sta_records', 1, date, num_holder FROM daily_stats_refresh
)
SELECT table_name, count(is_row) AS row_count, min(date) AS first_date, max(date) AS last_date, fsum(value) AS value_sum
FROM table_names LEFT JOIN stored USING (table_name)
GROUP BY table_name
