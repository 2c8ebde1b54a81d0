-- Each job of a usable identifier call with the first match of its result.
WITH bodies AS (
    SELECT call_id, try_cast(request_json AS JSON) AS request, try_cast(response_json AS JSON) AS response
    FROM mapping_calls
    WHERE http_status = 200
), arrays AS (
    SELECT call_id, json_extract(request, '$[*]') AS jobs, json_extract(response, '$[*]') AS results
    FROM bodies
    WHERE json_type(request) = 'ARRAY' AND json_type(response) = 'ARRAY'
), pairs AS (
    SELECT call_id, unnest(range(len(jobs))) AS job_index, unnest(jobs) AS job, unnest(results) AS result
    FROM arrays
    WHERE len(jobs) = len(results) AND len([1 FOR item IN jobs || results IF json_type(item) <> 'OBJECT']) = 0
)
SELECT call_id, job_index::INT AS job_index, job ->> '$.idValue' AS isin,
    result ->> '$.data[0].ticker' AS ticker, result ->> '$.data[0].name' AS name
FROM pairs
