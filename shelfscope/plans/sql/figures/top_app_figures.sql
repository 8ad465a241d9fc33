WITH best AS (
    SELECT *, row_number() OVER (ORDER BY rating DESC, installs DESC, store <> 'play', source_id) AS place
    FROM {{unified_catalog}}
    QUALIFY place <= 10
)
SELECT app, min(place) OVER (PARTITION BY app) AS app_rank, category, rating, reviews, installs, price
FROM best
QUALIFY place = max(place) OVER (PARTITION BY app)
