-- The records of a first load and two updates, each of which only knows the holders stored before it.
-- uses: period_disclosures, holder_keys
WITH runs AS (
    SELECT *, 1 + (date > DATE '2012-12-30')::INT + (date > DATE '2013-06-30')::INT AS run FROM period_disclosures
), counts AS (
    SELECT run, org_name, clr_name, cut_name, count(*) AS n
    FROM runs JOIN holder_keys ON holder = org_name
    GROUP BY ALL
), first_names AS (
    SELECT *, CASE WHEN min(n) OVER (PARTITION BY cut_name) = 1
        THEN first_value(org_name) OVER (PARTITION BY cut_name ORDER BY n DESC, org_name)
        ELSE first_value(org_name) OVER (PARTITION BY clr_name ORDER BY n DESC, org_name) END AS resolved
    FROM counts
    WHERE run = 1
), first_holders AS (
    SELECT run, org_name, clr_name FROM first_names WHERE org_name = resolved
), register AS (
    SELECT * FROM first_holders
    UNION ALL
    SELECT run, org_name, clr_name FROM counts WHERE run = 2 AND clr_name NOT IN (SELECT clr_name FROM first_holders)
), names AS (
    SELECT run, org_name, resolved FROM first_names
    UNION ALL
    SELECT c.run, c.org_name, coalesce(first(r.org_name ORDER BY r.org_name <> c.org_name, r.org_name), c.org_name)
    FROM counts c LEFT JOIN register r ON r.clr_name = c.clr_name AND r.run < c.run
    WHERE c.run > 1
    GROUP BY c.run, c.org_name
)
SELECT DISTINCT resolved AS holder, issuer, isin, position, date
FROM runs JOIN names ON runs.run = names.run AND runs.holder = org_name
