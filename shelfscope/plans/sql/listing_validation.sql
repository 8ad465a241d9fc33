WITH checked AS (
    SELECT row_id, app,
           app IS NULL AS no_app,
           category IS NULL AS no_category,
           {{number: category}} IS NOT NULL AS shifted,
           rating <> 'NaN' AND ({{number: rating}} BETWEEN 1 AND 5) IS NOT TRUE AS bad_rating,
           reviews IS NOT NULL AND ({{number: reviews}} >= 0) IS NOT TRUE AS bad_reviews,
           installs IS NOT NULL AND ({{number: translate(installs, ',+', '')}} >= 0) IS NOT TRUE AS bad_installs,
           price IS NOT NULL AND ({{dollars: price}} >= 0) IS NOT TRUE AS bad_price,
           app_type <> CASE sign({{dollars: price}}) WHEN 1 THEN 'Paid' WHEN 0 THEN 'Free' END AS wrong_type
    FROM play_listings
)
SELECT row_id, problem, app
FROM checked
UNPIVOT (failed FOR problem IN (
    no_app, no_category, shifted, bad_rating, bad_reviews, bad_installs, bad_price, wrong_type))
WHERE failed
