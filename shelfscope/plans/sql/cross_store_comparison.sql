WITH firsts AS (
    SELECT {{match_key: app}} AS match_key, * FROM {{unified_catalog}}
    WHERE match_key <> ''
    QUALIFY row_number() OVER (PARTITION BY store, match_key ORDER BY source_id) = 1
)
SELECT match_key,
       CASE WHEN play.app IS NULL THEN 'appstore' WHEN other.app IS NULL THEN 'play' ELSE 'both' END AS presence,
       play.app AS play_app, other.app AS store_app,
       play.rating AS play_rating, other.rating AS store_rating,
       play.price AS play_price, other.price AS store_price,
       CASE WHEN play.rating BETWEEN 1 AND 5 AND other.rating BETWEEN 1 AND 5
            THEN play.rating - other.rating END AS rating_gap,
       play.price <> other.price AS price_differs
FROM (SELECT * FROM firsts WHERE store = 'play') AS play
FULL JOIN (SELECT * FROM firsts WHERE store = 'appstore') AS other USING (match_key)
