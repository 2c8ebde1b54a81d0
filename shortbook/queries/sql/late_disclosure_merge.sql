-- The panel rows up to the cutoff that change once the late records are merged in.
-- uses: record_arrivals, position_panel
WITH on_time AS (
    SELECT holder, isin, date, avg(position) AS reported
    FROM record_arrivals
    WHERE arrived_on <= DATE '2013-06-30'
    GROUP BY ALL
), filled AS (
    SELECT p.*, last_value(reported IGNORE NULLS) OVER (PARTITION BY holder, isin ORDER BY date) AS old_position
    FROM position_panel p LEFT JOIN on_time USING (holder, isin, date)
    WHERE date <= DATE '2013-06-30'
), moves AS (
    SELECT *, old_position - lag(old_position) OVER (PARTITION BY holder, isin ORDER BY date) AS old_move FROM filled
)
SELECT * EXCLUDE (old_move), if(old_position IS NULL, 'inserted', 'updated') AS action
FROM moves
WHERE old_position IS NULL OR abs(position - old_position) >= 1e-9
    OR covering <> coalesce(old_move <= -1e-9, false)::INT OR increase <> coalesce(old_move >= 1e-9, true)::INT
