-- The open positions of each security and day.
-- uses: position_panel
SELECT isin, date, fsum(position) AS short_interest, count(*) AS holder_count, max(position) AS largest_position,
    fsum(position * position) / (short_interest * short_interest) AS concentration
FROM position_panel
WHERE position > 0
GROUP BY isin, date
