-- Each holder's book at month end and its moves in the month.
-- uses: position_panel
WITH moves AS (
    SELECT *, position - lag(position, 1, 0) OVER (PARTITION BY holder, isin ORDER BY date) AS move,
        position > 0 AND date = last_day(date) AS open_at_end
    FROM position_panel
)
SELECT holder, date_trunc('month', date)::DATE AS month, count(*) FILTER (open_at_end) AS open_count,
    fsum(if(open_at_end, position, 0)) AS total_position,
    sum(increase)::BIGINT AS increases, sum(covering)::BIGINT AS coverings,
    fsum(if(move >= 1e-9, move, 0)) AS added, fsum(if(move <= -1e-9, -move, 0)) AS covered
FROM moves
GROUP BY holder, month
