SELECT app, count(*) AS call_count, count(*) FILTER (length(bullets) > 0) AS usable_calls,
       max(reply_id) FILTER (length(bullets) > 0) AS reply_id,
       array_to_string(arg_max(bullets, reply_id) FILTER (length(bullets) > 0), chr(10)) AS insights
FROM (SELECT *, {{bullets: completion}} AS bullets FROM {{reply_echo_removal}})
WHERE app IS NOT NULL
GROUP BY app
