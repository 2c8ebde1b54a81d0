-- An update's spellings against the stored register.
-- uses: holder_keys, update_disclosures
SELECT k.org_name,
    CASE WHEN s.org_name = k.org_name THEN 'exact' WHEN s.org_name IS NOT NULL THEN 'key' ELSE 'new' END AS match_kind,
    id_holder, coalesce(s.org_name, k.org_name) AS resolved_name
FROM holder_keys k LEFT JOIN stored_holders s ON clr_name = regexp_replace(lower(s.org_name), '[,. ]', '', 'g')
WHERE k.org_name IN (SELECT holder FROM update_disclosures)
QUALIFY row_number() OVER (PARTITION BY k.org_name ORDER BY s.org_name <> k.org_name, id_holder) = 1
