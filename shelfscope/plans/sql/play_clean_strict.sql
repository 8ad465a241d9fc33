WITH survivors AS (
    SELECT min(row_id) AS row_id, app, category, {{number: rating}} AS stars, reviews, app_size, installs, app_type,
           price, audience, description
    FROM play_listings
    WHERE app IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, app, category, stars AS rating,
       coalesce({{truncate: {{number: reviews}}}}, 0) AS reviews,
       CASE WHEN contains(app_size, 'M') THEN {{number: replace(app_size, 'M', '')}}
            WHEN contains(app_size, 'k') THEN {{number: replace(app_size, 'k', '')}} / 1024 END AS size_mb,
       {{installs_strict: installs}} AS installs,
       CASE WHEN {{dollars: price}} > 0 THEN 'Paid' ELSE 'Free' END AS app_type,
       coalesce({{dollars: price}}, 0) AS price,
       audience, description
FROM survivors
