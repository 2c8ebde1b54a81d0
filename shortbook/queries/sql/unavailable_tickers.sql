-- The mapped tickers without any bar.
-- uses: ticker_lookup, current_bars
SELECT ticker, count(*) AS isin_count
FROM ticker_lookup ANTI JOIN current_bars USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
