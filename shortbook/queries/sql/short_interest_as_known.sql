-- Month-end short interest from the records known by then, beside the final figure.
-- uses: calendar_days, record_arrivals, short_interest_daily
WITH month_ends AS (
    SELECT date AS as_of FROM calendar_days WHERE date = last_day(date)
), known_positions AS (
    SELECT as_of, holder, isin, avg(position) AS known
    FROM month_ends JOIN record_arrivals ON greatest(date, arrived_on) <= as_of
    GROUP BY as_of, holder, isin, date
    QUALIFY date = max(date) OVER (PARTITION BY as_of, holder, isin)
), known AS (
    SELECT as_of, isin, fsum(known) AS interest, count(*) AS holders
    FROM known_positions
    WHERE known >= 1e-9
    GROUP BY ALL
), final AS (
    SELECT date AS as_of, isin, short_interest FROM short_interest_daily WHERE date = last_day(date)
)
SELECT as_of, isin, coalesce(interest, 0) AS known_interest, coalesce(holders, 0) AS known_holders,
    coalesce(short_interest, 0) AS final_interest
FROM known FULL JOIN final USING (as_of, isin)
