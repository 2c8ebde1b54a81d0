-- The raw disclosures of the reporting period as they come back from CSV.
-- uses: checked_disclosures
SELECT nullif(positionsinhaber, '') AS positionsinhaber, nullif(emittent, '') AS emittent, nullif(isin, '') AS isin,
    nullif(position_text, '') AS position_text, datum
FROM checked_disclosures
WHERE NOT bad_date AND datum BETWEEN '2012-01-01' AND '2013-12-31'
