-- Each security's best match on the home exchange.
SELECT isin, ticker, security_name AS name
FROM listings
WHERE exch_code = 'GY' AND security_type = 'Common Stock'
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY match_rank, ticker NULLS LAST, security_name NULLS LAST) = 1
