-- The Kaplan-Meier curve of episode lengths.
-- uses: position_episodes
WITH lengths AS (
    SELECT open_days, (sum(count(*)) OVER (ORDER BY open_days DESC))::BIGINT AS at_risk,
        count(closed_on) AS closed_count, count(*) - count(closed_on) AS censored_count
    FROM position_episodes
    GROUP BY open_days
)
SELECT *, product(1 - closed_count / at_risk) OVER (ORDER BY open_days) AS survival FROM lengths
