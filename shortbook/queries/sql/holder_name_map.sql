-- Each spelling with the winner of its key, and its final name after the prefix rule.
-- uses: period_disclosures, holder_keys
WITH counts AS (
    SELECT org_name, clr_name, cut_name, count(*) AS row_count
    FROM period_disclosures JOIN holder_keys ON holder = org_name
    GROUP BY ALL
)
SELECT *,
    first_value(org_name) OVER (PARTITION BY clr_name ORDER BY row_count DESC, org_name) AS key_name,
    CASE WHEN min(row_count) OVER (PARTITION BY cut_name) = 1
        THEN first_value(org_name) OVER (PARTITION BY cut_name ORDER BY row_count DESC, org_name)
        ELSE key_name END AS final_name
FROM counts
