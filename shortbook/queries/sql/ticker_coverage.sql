-- The securities and records that are unmapped, unpriced and priced.
-- uses: record_arrivals, ticker_lookup, unavailable_tickers
WITH statuses AS (
    SELECT isin,
        CASE WHEN ticker IS NULL THEN 'unmapped' WHEN isin_count > 0 THEN 'unpriced' ELSE 'priced' END AS status
    FROM record_arrivals JOIN ticker_lookup USING (isin) LEFT JOIN unavailable_tickers USING (ticker)
)
SELECT status, count(DISTINCT isin) AS isin_count, count(isin) AS record_count
FROM (VALUES ('unmapped'), ('unpriced'), ('priced')) every(status) LEFT JOIN statuses USING (status)
GROUP BY status
