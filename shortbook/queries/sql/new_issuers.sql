-- The issuers that an update adds.
-- uses: update_disclosures, first_listings, current_bars
SELECT (SELECT coalesce(max(id_issuer), 0) FROM stored_issuers) + row_number() OVER (ORDER BY isin) AS id_issuer,
    isin, priced.ticker, name
FROM (SELECT isin FROM update_disclosures EXCEPT SELECT isin FROM stored_issuers)
LEFT JOIN first_listings l USING (isin)
LEFT JOIN (SELECT DISTINCT ticker FROM current_bars) priced ON l.ticker = priced.ticker
