-- The runs of panel days with a position above 0.
-- uses: position_panel
WITH runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY holder, isin ORDER BY date))::INT AS run
    FROM position_panel
    WHERE position > 0
)
SELECT holder, isin, min(date) AS opened_on, nullif(max(date), DATE '2013-12-31') + 1 AS closed_on,
    count(*)::INT AS open_days, max(position) AS peak_position, avg(position) AS mean_position
FROM runs
GROUP BY holder, isin, run
