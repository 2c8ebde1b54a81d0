-- The daily statistics of a first load.
-- uses: position_panel
SELECT date, count(DISTINCT holder) AS num_holder, count(DISTINCT isin) AS num_isin,
    sum(covering)::BIGINT AS num_coverring, sum(increase)::BIGINT AS num_increase
FROM position_panel
WHERE position > 0
GROUP BY date
