-- The next month's return of each fifth of the shorted securities.
-- uses: market_index_load, short_interest_daily, issuer_dimension, price_panel
WITH month_ends AS (
    SELECT date_trunc('month', date) AS month, max(date) AS day FROM market_index_load GROUP BY month
), members AS (
    SELECT formed.day AS formation_date, short_interest, later.adj_close / earlier.adj_close - 1 AS member_return,
        row_number() OVER (PARTITION BY formed.day ORDER BY round(short_interest, 6), isin) - 1 AS place,
        count(*) OVER (PARTITION BY formed.day) AS size
    FROM month_ends formed
    JOIN month_ends held ON held.month = formed.month + INTERVAL 1 MONTH
    JOIN short_interest_daily s ON s.date = formed.day
    JOIN issuer_dimension i USING (isin)
    JOIN price_panel earlier ON earlier.ticker = i.ticker AND earlier.date = formed.day
    JOIN price_panel later ON later.ticker = i.ticker AND later.date = held.day
    WHERE earlier.adj_close > 0 AND later.adj_close > 0
)
SELECT formation_date, (5 * place // size + 1)::INT AS quintile, count(*) AS isin_count,
    avg(short_interest) AS mean_interest, avg(member_return) AS mean_return
FROM members
GROUP BY ALL
