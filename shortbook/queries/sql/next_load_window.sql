-- Each stored panel's mark and the next range to fetch.
WITH marks AS (
    SELECT 'positions' AS table_name, max(position_date) AS mark, count(*) AS snapshot_rows
    FROM stored_positions
    WHERE position_date = (SELECT max(position_date) FROM stored_positions)
    UNION ALL
    SELECT 'stocks', max(bar_date), count(*)
    FROM stored_stocks
    WHERE bar_date = (SELECT max(bar_date) FROM stored_stocks)
)
SELECT *, mark + 1 AS start_date, DATE '2013-12-31' AS end_date, end_date > mark AS due,
    strftime(start_date, '%d.%m.%Y') AS start_label, strftime(end_date, '%d.%m.%Y') AS end_label,
    strftime(start_date, 'shortposition_%Y%m%d_') || strftime(end_date, '%Y%m%d.csv') AS file_name
FROM marks
