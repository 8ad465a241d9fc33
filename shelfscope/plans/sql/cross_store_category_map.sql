WITH apps AS (SELECT * FROM {{unified_catalog}} WHERE category IS NOT NULL)
SELECT other.category AS store_category, play.category AS play_category,
       sum(count(*)) OVER (PARTITION BY other.category)::BIGINT AS shared_apps,
       count(*) AS agreeing_apps, agreeing_apps / shared_apps AS agreement
FROM apps AS play JOIN apps AS other USING (app)
WHERE play.store = 'play' AND other.store = 'appstore'
GROUP BY other.category, play.category
QUALIFY row_number() OVER (PARTITION BY other.category ORDER BY count(*) DESC, play.category) = 1
