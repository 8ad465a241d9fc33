WITH requested AS (
    SELECT app_id, min(request_id) AS request_id FROM store_requests GROUP BY app_id
)
SELECT * FROM {{store_calls}} JOIN requested USING (app_id)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
