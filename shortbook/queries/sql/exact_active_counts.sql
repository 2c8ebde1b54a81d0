-- The true numbers of holders, securities and positions reported in the 30 days up to each day.
-- uses: record_arrivals
WITH windows AS (
    SELECT holder, isin, date + unnest(range(30))::INT AS window_end FROM record_arrivals
)
SELECT window_end AS date, count(*) AS record_count, count(DISTINCT holder) AS holders, count(DISTINCT isin) AS isins,
    count(DISTINCT (holder, isin)) AS pairs
FROM windows
WHERE window_end <= DATE '2013-12-31'
GROUP BY window_end
