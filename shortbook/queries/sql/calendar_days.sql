-- Every day that a panel can cover.
SELECT range::DATE AS date FROM range(DATE '2011-01-01', DATE '2014-01-01', INTERVAL 1 DAY)
