-- The trading days that an update adds to the stored price panel.
-- uses: market_index_load, current_bars
WITH new_days AS (
    SELECT date FROM market_index_load WHERE date > (SELECT max(bar_date) FROM stored_stocks)
), new_bars AS (
    SELECT *
    FROM current_bars SEMI JOIN stored_issuers USING (ticker) SEMI JOIN new_days USING (date)
    WHERE date > (SELECT max(position_date) FROM stored_positions)
), snapshot AS (
    SELECT ticker, bar_date, adj_close AS stored_close
    FROM stored_stocks
    WHERE bar_date = (SELECT max(bar_date) FROM stored_stocks)
), starts AS (
    SELECT ticker, min(date) AS first_date
    FROM (SELECT ticker, date FROM new_bars UNION ALL SELECT ticker, bar_date FROM snapshot)
    GROUP BY ticker
)
SELECT date, high, low, open, close, volume,
    coalesce(last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date), stored_close) AS adj_close,
    ticker
FROM starts JOIN new_days ON date >= first_date
LEFT JOIN new_bars USING (ticker, date)
LEFT JOIN snapshot USING (ticker)
