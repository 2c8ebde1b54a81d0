-- The records of an update.
-- uses: update_disclosures, known_holder_matches
SELECT DISTINCT resolved_name AS holder, issuer, isin, position, date
FROM update_disclosures d JOIN known_holder_matches ON d.holder = org_name
