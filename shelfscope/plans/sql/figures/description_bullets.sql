SELECT store, app, description IS NULL AS failed, length(bullets) AS bullet_count,
       array_to_string(bullets, chr(10)) AS insights
FROM (SELECT *, {{bullets: coalesce(description, '')}} AS bullets FROM {{unified_catalog}})
