-- The warehouse's seven tables.
SELECT unnest(['records', 'holders', 'positions', 'issuers', 'stocks', 'markets', 'sta_records']) AS table_name
