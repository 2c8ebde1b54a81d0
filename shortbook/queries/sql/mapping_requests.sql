-- The disclosed ISINs as JSON requests of 100 jobs.
-- uses: period_disclosures
WITH batches AS (
    SELECT isin, (row_number() OVER (ORDER BY isin) - 1) // 100 AS batch_id
    FROM (SELECT DISTINCT isin FROM period_disclosures)
)
SELECT batch_id, count(*)::INT AS job_count,
    to_json(
        list({idType: 'ID_ISIN', idValue: isin, exchCode: 'GY', securityType: 'Common Stock'} ORDER BY isin)
    )::VARCHAR AS request
FROM batches
GROUP BY batch_id
