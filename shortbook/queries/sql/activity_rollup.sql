-- Disclosure activity by month, quarter, year and overall.
-- uses: position_changes
WITH periods AS (
    SELECT *,
        unnest([strftime(date, '%Y-%m'), year(date) || '-Q' || quarter(date), year(date)::VARCHAR, 'all']) AS period
    FROM position_changes
)
SELECT period, count(*) AS observation_count,
    count(DISTINCT holder) AS holder_count, count(DISTINCT isin) AS isin_count,
    sum(increase)::BIGINT AS increases, sum(covering)::BIGINT AS coverings,
    count(*) FILTER (position <= 0 AND previous_position > 0) AS closings
FROM periods
GROUP BY period
