-- Short interest on trading days, with issuer, stock price and index.
-- uses: short_interest_daily, market_index_load, issuer_dimension, price_panel
SELECT isin, date, ticker, name, short_interest, holder_count, adj_close, volume, index_close
FROM short_interest_daily
JOIN (SELECT date, adj_close AS index_close FROM market_index_load) USING (date)
JOIN issuer_dimension USING (isin)
LEFT JOIN price_panel USING (ticker, date)
