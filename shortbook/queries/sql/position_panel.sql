-- The daily panel of a first load.
-- uses: position_changes, calendar_days
WITH grid AS (
    SELECT holder, isin, date
    FROM (SELECT holder, isin, min(date) AS first_date FROM position_changes GROUP BY ALL)
    JOIN calendar_days ON date >= first_date
)
SELECT date, holder, isin,
    last_value(position IGNORE NULLS) OVER (PARTITION BY holder, isin ORDER BY date) AS position,
    coalesce(covering, 0) AS covering, coalesce(increase, 0) AS increase
FROM grid LEFT JOIN position_changes USING (holder, isin, date)
