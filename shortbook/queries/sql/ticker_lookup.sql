-- Every disclosed ISIN with its ticker and name.
-- uses: period_disclosures, first_listings
SELECT * FROM (SELECT DISTINCT isin FROM period_disclosures) LEFT JOIN first_listings USING (isin)
