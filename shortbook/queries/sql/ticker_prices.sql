-- The current bars of the disclosed securities' tickers.
-- uses: current_bars, ticker_lookup
SELECT * FROM current_bars SEMI JOIN ticker_lookup USING (ticker)
