-- DuckDB's own edit distance counts bytes, so the three kinds of edit are spelled out.
WITH name_keys AS (
    SELECT {{match_key: app}} AS name_key, bool_or(store = 'play') AS in_play FROM {{unified_catalog}} GROUP BY ALL
), shortened AS (
    SELECT *, left(name_key, place) || substr(name_key, place + 2) AS shorter
    FROM (SELECT *, unnest(range(length(name_key))) AS place FROM name_keys)
), play AS (
    SELECT * FROM shortened WHERE in_play
), other AS (
    SELECT * FROM shortened WHERE NOT in_play
), pairs(store_key, play_key) AS (
    SELECT other.name_key, play.name_key FROM other JOIN play USING (shorter, place)
    UNION SELECT other.name_key, play.name_key FROM other JOIN play ON other.name_key = play.shorter
    UNION SELECT other.name_key, play.name_key FROM other JOIN play ON other.shorter = play.name_key
)
SELECT *, count(*) OVER (PARTITION BY store_key) AS candidate_count FROM pairs
