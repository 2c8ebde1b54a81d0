-- The days that an update adds to the stored panel.
-- uses: clean_update, calendar_days
WITH reported AS (
    SELECT holder, isin, date, round(avg(position), 12) AS position FROM clean_update GROUP BY holder, isin, date
    UNION ALL
    SELECT holder, isin, position_date, position_pct
    FROM stored_positions
    WHERE position_date = (SELECT max(position_date) FROM stored_positions)
), filled AS (
    SELECT date, holder, isin,
        last_value(position IGNORE NULLS) OVER (PARTITION BY holder, isin ORDER BY date) AS position
    FROM (SELECT holder, isin, min(date) AS first_date FROM reported GROUP BY ALL)
    JOIN calendar_days ON date >= first_date
    LEFT JOIN reported USING (holder, isin, date)
)
SELECT *,
    coalesce(lag(position) OVER series - position >= 1e-9, false)::INT AS covering,
    coalesce(position - lag(position) OVER series >= 1e-9, true)::INT AS increase
FROM filled
WINDOW series AS (PARTITION BY holder, isin ORDER BY date)
QUALIFY date > (SELECT max(position_date) FROM stored_positions)
