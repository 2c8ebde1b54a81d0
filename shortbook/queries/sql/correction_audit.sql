-- Every value that a first load repairs and every spelling that it renames.
-- uses: holder_name_map, period_disclosures
SELECT 'name_key' AS rule, org_name AS old_name, key_name AS new_name
FROM holder_name_map
WHERE org_name <> key_name
UNION ALL BY NAME
SELECT 'name_prefix' AS rule, org_name AS old_name, final_name AS new_name
FROM holder_name_map
WHERE org_name <> final_name AND cut_name IN (SELECT cut_name FROM holder_name_map WHERE row_count = 1)
UNION ALL BY NAME
SELECT 'percent' AS rule, round(position * 100, 8) AS old_position, position AS new_position, isin, date
FROM period_disclosures
WHERE repaired
