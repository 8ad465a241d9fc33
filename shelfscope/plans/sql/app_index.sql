SELECT app, row_number() OVER (ORDER BY app) AS name_no, bool_or(store = 'play') AS in_play,
       bool_or(store = 'appstore') AS in_appstore
FROM {{unified_catalog}}
GROUP BY app
