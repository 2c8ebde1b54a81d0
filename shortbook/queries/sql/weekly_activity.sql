-- The filings per security and week.
-- uses: period_disclosures
SELECT isin, date_trunc('week', date)::DATE AS week_start, count(*) AS filing_count,
    count(*) FILTER (position = 0) AS zero_count, count(*) FILTER (repaired) AS repaired_count,
    max(position) AS max_position
FROM period_disclosures
GROUP BY ALL
