-- Each invalid ISIN with the closest valid one, found by comparing all pairs.
-- uses: isin_check
SELECT bad.isin, bad.status, bad.row_count,
    first(good.isin ORDER BY good.isin <> tidied, good.row_count DESC, good.isin) AS suggested_isin
FROM (SELECT *, upper(trim(isin, ' ')) AS tidied FROM isin_check WHERE status <> 'valid') bad
LEFT JOIN (FROM isin_check WHERE status = 'valid') good ON length(tidied) <= 12 AND levenshtein(tidied, good.isin) <= 1
GROUP BY ALL
