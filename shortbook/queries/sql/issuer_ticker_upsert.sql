-- The stored issuers after retrying those without a ticker and adding the new ones.
-- uses: first_listings, current_bars, new_issuers
SELECT id_issuer, s.isin, coalesce(s.ticker, l.ticker) AS ticker, if(l.isin IS NULL, security_name, name) AS name,
    if(l.isin IS NULL, 'kept', 'updated') AS action
FROM stored_issuers s
LEFT JOIN (FROM first_listings SEMI JOIN current_bars USING (ticker)) l ON l.isin = s.isin AND s.ticker IS NULL
UNION ALL
SELECT *, 'inserted' FROM new_issuers
