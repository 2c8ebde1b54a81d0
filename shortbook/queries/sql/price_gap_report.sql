-- The runs of trading days without a close.
-- uses: price_panel, trading_days
WITH gaps AS (
    SELECT ticker, date, day_number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM price_panel JOIN trading_days USING (date)
    WHERE close IS NULL
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS gap_days,
    max(date) = (SELECT max(date) FROM trading_days) AS ongoing
FROM gaps
GROUP BY ticker, run
