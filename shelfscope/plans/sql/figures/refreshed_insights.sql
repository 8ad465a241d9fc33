WITH queue AS MATERIALIZED (
    SELECT queued.*, category, reviews, description, {{bullets: coalesce(description, '')}} AS bullets
    FROM {{insight_refresh_queue}} AS queued JOIN play_listings USING (row_id)
)
SELECT app, reason AS refresh_reason, description IS NULL AS failed, coalesce(category, 'Unknown') AS category, rating,
       {{expand_count: reviews}} AS reviews, installs, price, length(bullets) AS bullet_count,
       array_to_string(bullets, chr(10)) AS insights
FROM queue
UNION ALL
SELECT app, NULL, NULL, category, rating, reviews, installs, price, coalesce(length(bullets), 0),
       coalesce(array_to_string(bullets, chr(10)), '')
FROM {{insight_records}} ANTI JOIN queue USING (app)
QUALIFY row_number() OVER (PARTITION BY app ORDER BY file_id DESC) = 1
