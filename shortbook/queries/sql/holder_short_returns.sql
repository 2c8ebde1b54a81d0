-- The position-weighted daily gain of each holder's shorts per month.
-- uses: position_panel, issuer_dimension, stock_returns
SELECT holder, date_trunc('month', r.date)::DATE AS month, count(*) AS position_days,
    -fsum(position * stock_return) / fsum(position) AS short_return,
    -fsum(position * excess_return) / fsum(position) AS short_excess
FROM position_panel p
JOIN issuer_dimension i USING (isin)
JOIN stock_returns r ON r.ticker = i.ticker AND r.date = p.date + 1
WHERE position > 0 AND excess_return IS NOT NULL
GROUP BY holder, month
