-- What is left after peeling off holders and securities with fewer than three open positions.
-- uses: open_positions_as_of
WITH RECURSIVE peeled(holder, isin, position, holder_degree, isin_degree, is_final) AS (
    SELECT holder, isin, position, 3::BIGINT, 3::BIGINT, false FROM open_positions_as_of
    UNION ALL
    SELECT *, bool_and(least(holders, isins) >= 3) OVER ()
    FROM (
        SELECT holder, isin, position, count(*) OVER (PARTITION BY holder) AS isins,
            count(*) OVER (PARTITION BY isin) AS holders
        FROM peeled
        WHERE NOT is_final AND least(holder_degree, isin_degree) >= 3
    )
)
SELECT * EXCLUDE (is_final) FROM peeled WHERE is_final
