-- The rows of each feed that break each rule.
-- uses: checked_disclosures
WITH counts(table_name, rules, counts, checked_rows) AS (
    SELECT 'disclosures', ['holder', 'issuer', 'isin', 'position', 'date'], [
        count(*) FILTER (bad_holder), count(*) FILTER (bad_issuer), count(*) FILTER (bad_isin),
        count(*) FILTER (bad_position), count(*) FILTER (bad_date)], count(*)
    FROM checked_disclosures
    UNION ALL
    SELECT 'price_bars', ['adj_close', 'key'],
        [count(*) - count(nullif(adj_close, 'NaN')), count(*) - count(DISTINCT (symbol, bar_date))], count(*)
    FROM price_bars
    UNION ALL
    SELECT 'index_bars', ['adj_close', 'key'],
        [count(*) - count(nullif(adj_close, 'NaN')), count(*) - count(DISTINCT (symbol, bar_date))], count(*)
    FROM index_bars
    UNION ALL
    SELECT 'stored_stocks', ['adj_close', 'key'],
        [count(*) - count(nullif(adj_close, 'NaN')), count(*) - count(DISTINCT (ticker, bar_date))], count(*)
    FROM stored_stocks
    UNION ALL
    SELECT 'stored_positions', ['covering', 'increase', 'key'], [
        count(*) FILTER (covering NOT IN (0, 1)), count(*) FILTER (increase NOT IN (0, 1)),
        count(*) - count(DISTINCT (holder, isin, position_date))], count(*)
    FROM stored_positions
)
SELECT table_name, unnest(rules) AS rule, unnest(counts) AS violations, checked_rows FROM counts
