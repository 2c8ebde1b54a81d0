-- Each security's most recent answer from the identifier service.
-- uses: mapping_responses
SELECT isin, ticker, name
FROM mapping_responses JOIN mapping_calls USING (call_id)
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY called_at DESC, call_id DESC, job_index DESC) = 1
