-- The pairs of holders that share at least two open positions.
-- uses: open_positions_as_of
WITH books AS (
    SELECT *, count(*) OVER (PARTITION BY holder) AS size FROM open_positions_as_of
)
SELECT a.holder AS holder_a, b.holder AS holder_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard, sum(least(a.position, b.position)) AS shared_position
FROM books a JOIN books b ON a.isin = b.isin AND a.holder < b.holder
GROUP BY a.holder, b.holder, a.size, b.size
HAVING shared_count >= 2
