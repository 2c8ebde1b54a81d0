-- Each updated series' latest position and the direction of its last move.
-- uses: clean_update
WITH days AS (
    SELECT holder, isin, date, avg(position) AS mean FROM clean_update GROUP BY ALL
), snapshot AS (
    FROM stored_positions WHERE position_date = (SELECT max(position_date) FROM stored_positions)
)
SELECT holder, isin, date, mean AS position,
    coalesce(lag(mean) OVER (PARTITION BY holder, isin ORDER BY date), position_pct) AS previous_position,
    coalesce(previous_position - mean >= 1e-9, false)::INT AS covering,
    coalesce(mean - previous_position >= 1e-9, true)::INT AS increase
FROM days LEFT JOIN snapshot USING (holder, isin)
QUALIFY date = max(date) OVER (PARTITION BY holder, isin)
