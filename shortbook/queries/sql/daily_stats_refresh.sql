-- The daily statistics after an update.
-- uses: updated_positions
SELECT date, count(DISTINCT holder) AS num_holder, count(DISTINCT isin) AS num_isin,
    sum(covering)::BIGINT AS num_coverring, sum(increase)::BIGINT AS num_increase
FROM updated_positions
WHERE position > 0
GROUP BY date
