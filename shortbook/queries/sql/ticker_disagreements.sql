-- The securities whose listed ticker differs from the service's latest answer.
-- uses: first_listings, latest_answers
SELECT isin, l.ticker AS listed_ticker, l.name AS listed_name, a.ticker AS answered_ticker, a.name AS answered_name
FROM first_listings l JOIN latest_answers a USING (isin)
WHERE l.ticker IS DISTINCT FROM a.ticker
