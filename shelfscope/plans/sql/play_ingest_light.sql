SELECT row_id, app, category, coalesce({{number: rating}}, 0) AS rating, reviews, app_size,
       {{installs_digits: installs}} AS installs, app_type, coalesce({{dollars: price}}, 0) AS price,
       audience, description
FROM play_listings
