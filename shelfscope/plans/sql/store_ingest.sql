WITH answers AS (
    SELECT app_id, http_status, record FROM {{store_calls}}
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT app_id, http_status, unnest({{store_listing}})
FROM (SELECT DISTINCT app_id FROM store_requests WHERE app_id IS NOT NULL) LEFT JOIN answers USING (app_id)
