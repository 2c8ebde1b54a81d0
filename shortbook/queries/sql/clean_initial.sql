-- The numbered records of a first load.
-- uses: record_arrivals
SELECT row_number() OVER (ORDER BY date, holder, isin, issuer, position) AS id_record,
    holder, issuer, isin, position, date
FROM record_arrivals
