-- Each reported day's mean position with its flags.
-- uses: record_arrivals
WITH means AS (
    SELECT holder, isin, date, round(avg(position), 12) AS position, count(*) AS record_count
    FROM record_arrivals
    GROUP BY holder, isin, date
)
SELECT *, lag(position) OVER (PARTITION BY holder, isin ORDER BY date) AS previous_position,
    coalesce(previous_position - position >= 1e-9, false)::INT AS covering,
    coalesce(position - previous_position >= 1e-9, true)::INT AS increase
FROM means
