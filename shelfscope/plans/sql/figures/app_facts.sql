SELECT store, app,
       concat_ws(chr(10), 'App Name: ' || app, 'Category: ' || coalesce(category, 'Unknown'), 'Rating: ' || rating,
                 'Reviews: ' || coalesce(reviews, '0'), 'Installs: ' || installs, 'Price: ' || price,
                 'Description: ' || coalesce(description, 'No description available.')) AS facts
FROM {{unified_catalog}}
