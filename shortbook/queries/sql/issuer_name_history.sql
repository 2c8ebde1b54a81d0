-- The issuer names of each security.
-- uses: record_arrivals
SELECT isin, issuer, count(*) AS record_count, min(date) AS first_date, max(date) AS last_date,
    row_number() OVER (PARTITION BY isin ORDER BY count(*) DESC, issuer) = 1 AS is_main
FROM record_arrivals
GROUP BY isin, issuer
