-- The observations at least ten times as large as both neighbours.
-- uses: position_changes
SELECT holder, isin, date, position, previous_position,
    lead(position) OVER (PARTITION BY holder, isin ORDER BY date) AS next_position
FROM position_changes
QUALIFY previous_position IS NOT NULL AND next_position IS NOT NULL AND greatest(previous_position, next_position) > 0
    AND position >= 10 * greatest(previous_position, next_position) - 1e-9
