-- The distinct values that break each link between the stored tables.
WITH links(rule, value, is_broken) AS (
    SELECT 'position_holder', holder, holder NOT IN (SELECT org_name FROM stored_holders) FROM stored_positions
    UNION ALL
    SELECT 'position_isin', isin, isin NOT IN (SELECT isin FROM stored_issuers) FROM stored_positions
    UNION ALL
    SELECT 'issuer_ticker', ticker, ticker NOT IN (SELECT ticker FROM stored_stocks) FROM stored_issuers
    UNION ALL
    SELECT 'stock_ticker', ticker, (ticker IN (SELECT ticker FROM stored_issuers)) IS NOT TRUE FROM stored_stocks
    UNION ALL
    SELECT 'issuer_twice', isin, count(*) OVER (PARTITION BY isin) > 1 FROM stored_issuers
    UNION ALL
    SELECT 'holder_twice', regexp_replace(lower(org_name), '[,. ]', '', 'g') AS key,
        count(*) OVER (PARTITION BY key) > 1
    FROM stored_holders
), rules(rule) AS (
    SELECT unnest(['position_holder', 'position_isin', 'issuer_ticker', 'stock_ticker', 'issuer_twice', 'holder_twice'])
)
SELECT rule, count(DISTINCT value) AS checked_values, count(DISTINCT value) FILTER (is_broken) AS violations
FROM rules LEFT JOIN links USING (rule)
GROUP BY rule
