-- The matching keys of each folded spelling.
-- uses: holder_name_keys
SELECT DISTINCT holder AS org_name, clr_name, cut_name FROM holder_name_keys
