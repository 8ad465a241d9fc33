WITH RECURSIVE named AS (
    SELECT DISTINCT app_id, {{match_key: app}} AS name_key FROM {{store_calls}} WHERE name_key <> ''
), reachable AS (
    SELECT app_id, app_id AS other FROM named
    UNION
    SELECT reachable.app_id, namesake.app_id
    FROM reachable JOIN named ON named.app_id = other JOIN named AS namesake USING (name_key)
)
SELECT reachable.app_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT name_key) AS name_count
FROM reachable JOIN named ON named.app_id = other
GROUP BY reachable.app_id
