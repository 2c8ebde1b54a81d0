-- The stored price panel under the warehouse's column names.
SELECT bar_date AS date, high, low, open_price AS open, close_price AS close, volume, adj_close, ticker
FROM stored_stocks
