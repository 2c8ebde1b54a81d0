-- The pairs of holders with at least three securities each that share half of them or more.
-- uses: position_episodes
WITH sets AS (
    SELECT holder, isin, count(*) OVER (PARTITION BY holder) AS size
    FROM position_episodes
    GROUP BY holder, isin
    QUALIFY size >= 3
)
SELECT a.holder AS holder_a, b.holder AS holder_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.isin = b.isin AND a.holder < b.holder
GROUP BY a.holder, b.holder, a.size, b.size
HAVING jaccard >= 0.5
