-- Excess returns on the trading days around increases and coverings.
-- uses: position_changes, issuer_dimension, trading_days, stock_returns
WITH events AS (
    SELECT if(increase = 1, 'increase', 'covering') AS kind, ticker, day_number AS day_zero,
        unnest(generate_series(-5, 20))::INT AS day_offset
    FROM position_changes o JOIN issuer_dimension USING (isin) ASOF JOIN trading_days d ON o.date <= d.date
    WHERE increase + covering = 1
)
SELECT kind, day_offset, count(*) AS event_count, favg(excess_return) AS mean_excess,
    sum(mean_excess) OVER (PARTITION BY kind ORDER BY day_offset) AS cumulative_excess
FROM events JOIN trading_days ON day_number = day_zero + day_offset JOIN stock_returns USING (ticker, date)
WHERE excess_return IS NOT NULL
GROUP BY kind, day_offset
