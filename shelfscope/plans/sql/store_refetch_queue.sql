WITH calls AS (
    SELECT app_id, fetch_id, http_status, app IS NOT NULL AS is_good,
           row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM {{store_calls}}
), histories AS (
    SELECT app_id, first(http_status ORDER BY age) AS last_status,
           coalesce(min(age) FILTER (is_good) - 1, count(*)) AS failures,
           arg_min(fetch_id, age) FILTER (is_good) AS last_good_fetch_id
    FROM calls GROUP BY app_id
), requested AS (
    SELECT app_id, count(*) AS request_count FROM store_requests WHERE app_id IS NOT NULL GROUP BY app_id
)
SELECT app_id,
       CASE WHEN failures IS NULL THEN 'never_answered' WHEN last_status IS NULL THEN 'timeout'
            WHEN last_status = 200 THEN 'bad_body' ELSE 'http_error' END AS reason,
       last_status, request_count, coalesce(failures, 0) AS failed_calls, last_good_fetch_id
FROM requested LEFT JOIN histories USING (app_id)
WHERE failures IS DISTINCT FROM 0
