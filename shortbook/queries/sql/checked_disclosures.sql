-- Every raw disclosure with the outcome of each check.
SELECT *,
    coalesce(positionsinhaber, '') = '' AS bad_holder,
    coalesce(emittent, '') = '' AS bad_issuer,
    coalesce(isin, '') = '' AS bad_isin,
    NOT coalesce(regexp_full_match(position_text, ' *-?[0-9]+([.,][0-9]+)? *'), false) AS bad_position,
    NOT coalesce(regexp_full_match(datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(datum AS DATE)) > 0, false)
        AS bad_date
FROM disclosures
