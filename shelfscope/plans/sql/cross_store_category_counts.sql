WITH apps AS {{unified_catalog}}
SELECT coalesce(play.category, play_category, other.category) AS category, count(*) AS app_count,
       count(*) FILTER (other.app IS NULL) AS play_only,
       count(*) FILTER (play.app IS NULL) AS appstore_only,
       app_count - play_only - appstore_only AS in_both
FROM (SELECT * FROM apps WHERE store = 'play') AS play
FULL JOIN (SELECT * FROM apps WHERE store = 'appstore') AS other ON play.app = other.app
LEFT JOIN {{cross_store_category_map}} ON store_category = other.category
GROUP BY 1
