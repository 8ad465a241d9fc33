WITH listed AS (
    SELECT app, row_id, least(rating, 5) AS rating, coalesce(installs, 0) AS installs, price
    FROM {{play_ingest_light}}
    WHERE app IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id DESC) = 1
), recorded AS (
    SELECT * FROM {{insight_records_load}} QUALIFY row_number() OVER (PARTITION BY app ORDER BY file_id DESC) = 1
)
SELECT app,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN bullet_count = 0 THEN 'failed'
            WHEN listed.rating <> recorded.rating OR listed.installs <> recorded.installs
                 OR listed.price <> recorded.price THEN 'changed' END AS reason,
       row_id, file_id, listed.rating, listed.installs, listed.price
FROM listed LEFT JOIN recorded USING (app)
WHERE reason IS NOT NULL
