-- Daily short interest beside its recent past.
-- uses: short_interest_daily
SELECT isin, date, short_interest, coalesce(earlier, 0) AS week_ago,
    sum(short_interest) OVER recent / 30 AS mean_30d, max(short_interest) OVER recent AS high_30d
FROM short_interest_daily
LEFT JOIN (SELECT isin, date + 7 AS date, short_interest AS earlier FROM short_interest_daily) USING (isin, date)
WINDOW recent AS (PARTITION BY isin ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
