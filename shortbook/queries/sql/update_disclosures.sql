-- The valid disclosures after the stored mark.
-- uses: parse_disclosures
SELECT *
FROM parse_disclosures
WHERE date > (SELECT max(position_date) FROM stored_positions) AND date <= DATE '2013-12-31'
