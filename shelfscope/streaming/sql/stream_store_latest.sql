SELECT app_id, fetch_id, app, category, rating, reviews, installs, price, app_type
FROM {{store_calls}}
WHERE app IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
