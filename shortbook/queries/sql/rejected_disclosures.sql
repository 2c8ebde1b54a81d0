-- The disclosures that cannot be loaded, with the first check they fail.
-- uses: checked_disclosures
SELECT positionsinhaber, emittent, isin, position_text, datum, landed_on,
    CASE WHEN bad_holder THEN 'holder' WHEN bad_issuer THEN 'issuer' WHEN bad_isin THEN 'isin'
        WHEN bad_position THEN 'position' WHEN bad_date THEN 'date' END AS reason
FROM checked_disclosures
WHERE reason IS NOT NULL
