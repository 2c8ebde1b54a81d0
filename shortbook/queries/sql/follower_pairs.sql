-- The holders that opened a short within a week after another one did.
-- uses: position_episodes
WITH follows AS (
    SELECT l.holder AS leader, f.holder AS follower, f.isin, f.opened_on, min(f.opened_on - l.opened_on) AS lag_days
    FROM position_episodes f JOIN position_episodes l
        ON l.isin = f.isin AND l.holder <> f.holder AND f.opened_on - l.opened_on BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT leader, follower, count(*) AS follow_count, count(DISTINCT isin) AS isin_count, avg(lag_days) AS mean_lag_days
FROM follows
GROUP BY leader, follower
