SELECT app, count(*) AS row_count, min(row_id) AS kept_row_id,
       count(DISTINCT category) AS category_count,
       count(DISTINCT stars) AS rating_count,
       count(DISTINCT {{dollars: price}}) AS price_count,
       min(stars) AS min_rating, max(stars) AS max_rating, first(stars ORDER BY row_id) AS kept_rating
FROM (SELECT *, {{number: rating}} AS stars FROM play_listings)
WHERE app IS NOT NULL
GROUP BY app
HAVING category_count > 1 OR rating_count > 1 OR price_count > 1
