-- The holders that an update adds.
-- uses: known_holder_matches, holder_keys
SELECT (SELECT coalesce(max(id_holder), 0) FROM stored_holders) + row_number() OVER (ORDER BY org_name) AS id_holder,
    org_name, clr_name, cut_name
FROM known_holder_matches JOIN holder_keys USING (org_name)
WHERE match_kind = 'new'
