SELECT app, row_id, category, rating, installs, price,
       min(scraped_at) OVER (PARTITION BY app)::DATE AS first_seen,
       max(scraped_at) OVER (PARTITION BY app)::DATE AS last_seen,
       count(*) OVER (PARTITION BY app) AS times_seen
FROM {{play_ingest_light}} JOIN (SELECT row_id, scraped_at FROM play_listings) USING (row_id)
WHERE app IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app ORDER BY scraped_at DESC NULLS LAST, row_id DESC) = 1
