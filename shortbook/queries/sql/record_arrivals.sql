-- Each record of a first load with the day its earliest copy landed.
-- uses: period_disclosures, holder_name_map
SELECT final_name AS holder, issuer, isin, position, date, min(landed_on) AS arrived_on
FROM period_disclosures d JOIN holder_name_map ON d.holder = org_name
GROUP BY ALL
