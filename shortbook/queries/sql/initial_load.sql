-- The summary of the warehouse after a first load.
-- uses: record_arrivals, holder_registry, position_panel, issuer_dimension, price_panel
-- uses: market_index_load, daily_stats, table_names
WITH stored(table_name, is_row, date, value) AS (
    SELECT 'records', 1, date, position FROM record_arrivals
    UNION ALL SELECT 'holders', 1, NULL, NULL FROM holder_registry
    UNION ALL SELECT 'positions', 1, date, position FROM position_panel
    UNION ALL SELECT 'issuers', 1, NULL, NULL FROM issuer_dimension
    UNION ALL SELECT 'stocks', 1, date, adj_close FROM price_panel WHERE adj_close IS NOT NULL
    UNION ALL SELECT 'markets', 1, date, adj_close FROM market_index_load WHERE adj_close IS NOT NULL
    UNION ALL SELECT 'sta_records', 1, date, num_holder FROM daily_stats
)
SELECT table_name, count(is_row) AS row_count, min(date) AS first_date, max(date) AS last_date, fsum(value) AS value_sum
FROM table_names LEFT JOIN stored USING (table_name)
GROUP BY table_name
