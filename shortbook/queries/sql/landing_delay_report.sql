-- How late each month's records arrived.
-- uses: record_arrivals
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS record_count,
        count(*) FILTER (arrived_on > last_day(date)) AS missed_count,
        list_sort(list((arrived_on - date)::INT)) AS delays
    FROM record_arrivals
    GROUP BY month
)
SELECT month, record_count, missed_count, delays[(record_count * 50 + 99) // 100] AS median_delay,
    delays[(record_count * 95 + 99) // 100] AS p95_delay, delays[-1] AS max_delay
FROM months
