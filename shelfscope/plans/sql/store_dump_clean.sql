WITH documents AS MATERIALIZED (
    SELECT file_id, content FROM store_dumps WHERE json_valid(content)
), records AS MATERIALIZED (
    SELECT file_id, element.key, element.value AS record
    FROM documents, json_each(content) AS element
    WHERE json_type(content) = 'ARRAY' AND element.type = 'OBJECT'
)
SELECT file_id, key::INTEGER + 1 AS record_no, unnest({{store_listing}}),
       (record ->> '$.developer.name') AS developer_name
FROM records
