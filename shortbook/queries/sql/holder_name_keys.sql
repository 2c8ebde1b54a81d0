-- Every raw holder spelling, folded to plain letters, with its two matching keys.
WITH characters AS (
    SELECT DISTINCT
        positionsinhaber AS raw_name,
        regexp_extract_all(positionsinhaber, '(?s)\p{Latin}\pM*|.') AS parts
    FROM disclosures
    WHERE positionsinhaber <> ''
), unaccented AS (
    SELECT raw_name, [if(regexp_matches(part, '^\p{Latin}'), strip_accents(part), part) FOR part IN parts] AS parts
    FROM characters
), folded AS (
    SELECT raw_name, array_to_string([
        CASE part
            WHEN 'ß' THEN 'ss' WHEN 'Æ' THEN 'AE' WHEN 'æ' THEN 'ae' WHEN 'Œ' THEN 'OE' WHEN 'œ' THEN 'oe'
            WHEN 'Þ' THEN 'Th' WHEN 'þ' THEN 'th'
            ELSE translate(part, 'ØøŁłĐđ‘’“”–' || chr(160), 'OoLlDd''''""- ')
        END FOR part IN parts], '') AS holder
    FROM unaccented
)
SELECT raw_name, holder, regexp_replace(lower(holder), '[,. ]', '', 'g') AS clr_name, left(clr_name, 5) AS cut_name
FROM folded
