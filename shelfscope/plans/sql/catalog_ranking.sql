SELECT store, app, rating, installs,
       row_number() OVER (ORDER BY rating DESC, installs DESC, store <> 'play', source_id) AS app_rank,
       rank() OVER (ORDER BY rating DESC, installs DESC) AS tied_rank
FROM {{unified_catalog}}
