-- Each observation with the latest price on or before its day.
-- uses: position_changes, issuer_dimension, price_panel
SELECT holder, isin, o.date, position, covering, increase, o.ticker, p.date AS price_date, adj_close
FROM (FROM position_changes JOIN issuer_dimension USING (isin)) o
ASOF LEFT JOIN price_panel p ON o.ticker = p.ticker AND o.date >= p.date
