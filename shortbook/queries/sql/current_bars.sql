-- The latest version of every bar of the home exchange in the reporting period.
SELECT bar_date AS date, nullif(high, 'NaN') AS high, nullif(low, 'NaN') AS low, nullif(open_price, 'NaN') AS open,
    nullif(close_price, 'NaN') AS close, nullif(volume, 'NaN') AS volume, nullif(adj_close, 'NaN') AS adj_close,
    left(symbol, -3) AS ticker
FROM price_bars
WHERE symbol LIKE '%.DE' AND bar_date BETWEEN DATE '2012-01-01' AND DATE '2013-12-31'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
