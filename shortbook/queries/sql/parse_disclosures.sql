-- The valid disclosures, typed and repaired in decimal arithmetic.
-- uses: checked_disclosures, holder_name_keys
WITH valid AS (
    SELECT *, try_cast(replace(trim(position_text), ',', '.') AS DECIMAL(18, 8)) AS written
    FROM checked_disclosures
    WHERE NOT (bad_holder OR bad_issuer OR bad_isin OR bad_position OR bad_date)
)
SELECT holder, emittent AS issuer, isin,
    if(written > 50, written::DECIMAL(30, 8) * 0.01, written)::VARCHAR::DOUBLE AS position,
    try_cast(datum AS DATE) AS date, written > 50 AS repaired, landed_on
FROM valid JOIN holder_name_keys ON raw_name = positionsinhaber
