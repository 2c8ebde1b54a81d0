-- The runs of a holder's filings in one security that are at most four days apart.
-- uses: period_disclosures, holder_keys
WITH gaps AS (
    SELECT clr_name, isin, date, position, date - lag(date) OVER (PARTITION BY clr_name, isin ORDER BY date) AS gap
    FROM period_disclosures JOIN holder_keys ON holder = org_name
), bursts AS (
    SELECT *, count(*) FILTER (gap > 4) OVER (PARTITION BY clr_name, isin ORDER BY date) AS burst FROM gaps
)
SELECT clr_name, isin, min(date) AS first_date, max(date) AS last_date, count(*) AS filing_count,
    min(position) AS min_position, max(position) AS max_position
FROM bursts
GROUP BY clr_name, isin, burst
