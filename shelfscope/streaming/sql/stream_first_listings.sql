SELECT app, row_id, category, rating, installs, price
FROM {{play_ingest_light}}
WHERE app IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id) = 1
