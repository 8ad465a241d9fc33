SELECT app, file_id, category,
       printf('%.1f', rating) AS rating_text,
       format('{:,}', reviews) AS reviews_text,
       format('{:,}', installs) AS installs_text,
       printf('$%.2f', price) AS price_text,
       {{truncate: confidence * 100}} || '%' AS confidence_text,
       coalesce(array_to_string(bullets, chr(10)), 'No insights available.') AS insights_text
FROM {{insight_records}}
QUALIFY row_number() OVER (PARTITION BY app ORDER BY file_id DESC) = 1
