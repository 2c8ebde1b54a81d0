-- The valid disclosures of the reporting period.
-- uses: parse_disclosures
SELECT * FROM parse_disclosures WHERE date BETWEEN DATE '2012-01-01' AND DATE '2013-12-31'
