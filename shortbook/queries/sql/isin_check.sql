-- Each ISIN as written, with the outcome of the format and check-digit tests.
WITH isins AS (
    SELECT isin, count(*) AS row_count,
        array_to_string([strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c) - 1 FOR c IN split(isin, '')], '') AS digits
    FROM disclosures
    WHERE isin <> ''
    GROUP BY isin
)
SELECT isin,
    CASE WHEN NOT regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]') THEN 'bad_format'
        WHEN list_sum([strpos(if(i % 2 = 0, '0516273849', '0123456789'), reverse(digits)[i]) - 1
            FOR i IN generate_series(1, length(digits))]) % 10 = 0 THEN 'valid'
        ELSE 'bad_check_digit' END AS status,
    row_count
FROM isins
