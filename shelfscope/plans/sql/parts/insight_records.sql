WITH documents AS MATERIALIZED (
    SELECT file_id, content FROM insight_files WHERE json_valid(content)
), entries AS (
    SELECT file_id, entry.key AS app, entry.value AS record, entry.id AS place
    FROM documents, json_each(content) AS entry
    WHERE json_type(content) = 'OBJECT'
    QUALIFY bool_and(entry.type = 'OBJECT') OVER (PARTITION BY file_id)
), records AS (
    SELECT file_id, app, arg_max(record, place) AS record, min(place) AS place FROM entries GROUP BY ALL
)
SELECT file_id, app,
       row_number() OVER (PARTITION BY file_id ORDER BY place)::INTEGER AS record_no,
       coalesce(record ->> 'category', 'Unknown') AS category,
       least(coalesce({{number: (record ->> 'rating')}}, 0), 5) AS rating,
       {{expand_count: (record ->> 'reviews')}} AS reviews,
       {{expand_count: (record ->> 'installs')}} AS installs,
       coalesce({{number: (record ->> 'price')}}, 0) AS price,
       coalesce({{number: (record ->> 'confidence')}}, 0) AS confidence,
       CASE WHEN json_type(record, '$.insights') = 'ARRAY'
            THEN [(item ->> '$') FOR item IN json_extract(record, '$.insights[*]') IF json_type(item) = 'VARCHAR']
       END AS bullets
FROM records
