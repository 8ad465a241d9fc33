WITH RECURSIVE nodes AS (
    SELECT fetch_id, app_id, NULL::VARCHAR AS field_path, record::JSON AS node
    FROM {{store_calls}} WHERE record IS NOT NULL
    UNION ALL
    SELECT fetch_id, app_id, concat_ws('.', field_path, member.key), coalesce(member.value, 'null')
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                                   WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
    FROM nodes
    WHERE json_type(node) <> 'OBJECT'
)
SELECT fetch_id, field_path, app_id, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN (node ->> '$') END AS text_value,
       CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN kind = 'array' THEN json_array_length(node)::INTEGER END AS array_length,
       CASE WHEN kind = 'array' THEN node::VARCHAR END AS array_json
FROM leaves
