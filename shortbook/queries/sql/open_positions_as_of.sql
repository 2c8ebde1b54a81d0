-- The open positions on the last day.
-- uses: position_changes
SELECT holder, isin, position, date AS last_date, (DATE '2013-12-31' - date)::INT AS age_days
FROM position_changes
QUALIFY date = max(date) OVER (PARTITION BY holder, isin) AND position > 0
