-- Each distinct filing with the bar of its day.
-- uses: period_disclosures, current_bars
WITH tickers AS (
    SELECT isin, ticker FROM stored_issuers QUALIFY id_issuer = min(id_issuer) OVER (PARTITION BY isin)
)
SELECT DISTINCT holder, isin, position, date, ticker, close, volume, adj_close
FROM period_disclosures JOIN tickers USING (isin) JOIN current_bars USING (ticker, date)
