WITH calls AS (
    SELECT app_id, fetch_id, http_status, record, app,
           row_number() OVER (PARTITION BY app_id ORDER BY fetched_at, fetch_id) AS attempt
    FROM {{store_calls}}
), answers AS (
    SELECT *, CASE WHEN app IS NOT NULL THEN 'good' WHEN http_status = 404 THEN 'not_found'
                   ELSE 'unresolved' END AS outcome,
           count(*) FILTER (http_status = 429) OVER (PARTITION BY app_id ORDER BY attempt) AS throttled
    FROM (SELECT DISTINCT app_id, unnest([1, 2, 3, 4]) AS attempt FROM store_requests WHERE app_id IS NOT NULL)
    LEFT JOIN calls USING (app_id, attempt)
), last_answers AS (
    SELECT * FROM answers WHERE outcome <> 'unresolved' OR attempt = 4
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY attempt) = 1
)
SELECT app_id, attempt::INTEGER AS attempts, throttled::INTEGER AS throttled_attempts, outcome, fetch_id, http_status,
       unnest({{store_listing}})
FROM last_answers
