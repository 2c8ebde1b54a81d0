-- The numbered holders of a first load.
-- uses: holder_keys, record_arrivals
SELECT row_number() OVER (ORDER BY org_name) AS id_holder, *
FROM holder_keys
WHERE org_name IN (SELECT holder FROM record_arrivals)
