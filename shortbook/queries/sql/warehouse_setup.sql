-- The summary of a warehouse that has just taken over an earlier store.
-- uses: table_names
WITH stored(table_name, is_row, date, value) AS (
    SELECT 'positions', 1, position_date, position_pct FROM stored_positions
    UNION ALL SELECT 'holders', 1, NULL, NULL FROM stored_holders
    UNION ALL SELECT 'issuers', 1, NULL, NULL FROM stored_issuers
    UNION ALL SELECT 'stocks', 1, bar_date, adj_close FROM stored_stocks
)
SELECT table_name, count(is_row) AS row_count, min(date) AS first_date, max(date) AS last_date, fsum(value) AS value_sum
FROM table_names LEFT JOIN stored USING (table_name)
WHERE table_name <> 'sta_records'
GROUP BY table_name
