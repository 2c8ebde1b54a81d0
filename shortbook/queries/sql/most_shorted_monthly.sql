-- The ten most shorted securities of each month.
-- uses: short_interest_daily, issuer_dimension
WITH means AS (
    SELECT date_trunc('month', date)::DATE AS month, isin,
        fsum(short_interest) / day(last_day(max(date))) AS mean_interest
    FROM short_interest_daily
    GROUP BY month, isin
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY round(mean_interest, 6) DESC, isin))::INT AS place,
    isin, ticker, name, mean_interest
FROM means JOIN issuer_dimension USING (isin)
QUALIFY place <= 10
