-- Each stock's least-squares line on the index.
-- uses: stock_returns
SELECT ticker, count(*) AS day_count, regr_intercept(stock_return, index_return) AS alpha,
    regr_slope(stock_return, index_return) AS beta,
    CASE WHEN count(DISTINCT stock_return) > 1 THEN corr(stock_return, index_return) ** 2 END AS r_squared
FROM stock_returns
WHERE excess_return IS NOT NULL
GROUP BY ticker
HAVING day_count >= 30 AND count(DISTINCT index_return) > 1
