WITH priced AS (
    SELECT app, scraped_at, row_id, {{dollars: price}} AS amount FROM play_listings
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY scraped_at, row_id) AS place,
           place - row_number() OVER (PARTITION BY app, amount ORDER BY scraped_at, row_id) AS island
    FROM priced
    WHERE app IS NOT NULL AND scraped_at IS NOT NULL AND amount IS NOT NULL
)
SELECT app, row_number() OVER history AS period_no, amount AS price,
       CASE WHEN amount > 0 THEN 'Paid' ELSE 'Free' END AS app_type,
       min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER history AS valid_to, count(*) AS sightings
FROM islands
GROUP BY app, amount, island
WINDOW history AS (PARTITION BY app ORDER BY min(place))
