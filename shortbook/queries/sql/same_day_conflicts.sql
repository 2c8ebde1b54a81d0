-- The days with several different positions.
-- uses: record_arrivals
SELECT holder, isin, date, count(*) AS record_count, count(DISTINCT position) AS value_count,
    min(position) AS min_position, max(position) AS max_position, avg(position) AS mean_position
FROM record_arrivals
GROUP BY holder, isin, date
HAVING value_count > 1
