WITH generated AS (
    SELECT *, row_number() OVER (ORDER BY rating DESC, installs DESC, store <> 'play', source_id) AS place
    FROM {{unified_catalog}}
), shown AS (
    SELECT app, store, min(place) OVER (PARTITION BY app) AS first_place, category, least(rating, 5) AS rating,
           {{expand_count: reviews}} AS reviews, coalesce({{truncate: installs}}, 0) AS installs, price,
           {{bullets: coalesce(description, '')}} AS bullets
    FROM generated
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY place DESC) = 1
), listed AS (
    SELECT app, row(least(rating, 5), coalesce(installs, 0), price) AS figures
    FROM {{play_ingest_light}}
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id DESC) = 1
)
SELECT app, store, row_number() OVER (ORDER BY rating DESC, first_place) AS dashboard_rank,
       coalesce(category, 'Unknown') AS category,
       printf('%.1f', rating) AS rating_text,
       format('{:,}', reviews) AS reviews_text,
       format('{:,}', installs) AS installs_text,
       printf('$%.2f', price) AS price_text,
       array_to_string(bullets, chr(10)) AS insights_text,
       CASE WHEN figures IS NULL THEN NULL
            WHEN length(bullets) = 0 THEN 'failed'
            WHEN figures <> row(rating, installs, price) THEN 'changed' END AS refresh_reason
FROM shown LEFT JOIN listed USING (app)
