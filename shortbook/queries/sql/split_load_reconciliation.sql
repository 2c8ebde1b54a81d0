-- The panels of a full and a split load, compared row by row.
-- uses: position_panel, split_load_panel
WITH compared AS (
    SELECT date, f.position AS full_position, s.position AS split_position,
        abs(f.position - s.position) >= 1e-9 OR f.covering <> s.covering OR f.increase <> s.increase AS differs
    FROM position_panel f FULL JOIN split_load_panel s USING (holder, isin, date)
)
SELECT date_trunc('month', date)::DATE AS month,
    count(*) FILTER (split_position IS NULL) AS only_full, count(*) FILTER (full_position IS NULL) AS only_split,
    count(*) FILTER (differs) AS different, count(*) FILTER (NOT differs) AS matching
FROM compared
GROUP BY ALL
