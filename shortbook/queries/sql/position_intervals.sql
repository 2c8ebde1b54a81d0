-- The runs of panel days with an unchanged position.
-- uses: position_panel
WITH runs AS (
    SELECT *, sum(covering + increase) OVER (PARTITION BY holder, isin ORDER BY date) AS run FROM position_panel
)
SELECT holder, isin, min(date) AS valid_from, max(date) AS valid_to, arg_min(position, date) AS position,
    max(date) = DATE '2013-12-31' AS is_current
FROM runs
GROUP BY holder, isin, run
