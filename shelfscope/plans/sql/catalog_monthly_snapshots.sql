WITH scrapes AS (
    SELECT light.*, scraped_at, date_trunc('month', scraped_at)::DATE AS scraped_in
    FROM {{play_ingest_light}} AS light JOIN play_listings USING (row_id)
    WHERE light.app IS NOT NULL AND scraped_at IS NOT NULL
), snapshots AS (
    SELECT month_start, app, row_id, category, rating, coalesce(installs, 0) AS installs, price,
           {{number: reviews}} AS reviews
    FROM (SELECT DISTINCT scraped_in AS month_start FROM scrapes) JOIN scrapes ON scraped_in <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, app ORDER BY scraped_at DESC, row_id DESC) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY rating DESC, installs DESC, row_id) AS app_rank
    FROM snapshots
)
SELECT *, lag(app_rank) OVER history AS previous_rank, reviews - lag(reviews) OVER history AS review_gain
FROM ranked
WINDOW history AS (PARTITION BY app ORDER BY month_start)
