-- The numbered issuers of a first load.
-- uses: ticker_lookup, current_bars
SELECT row_number() OVER (ORDER BY isin) AS id_issuer, isin, priced.ticker, name
FROM ticker_lookup l LEFT JOIN (SELECT DISTINCT ticker FROM current_bars) priced ON l.ticker = priced.ticker
