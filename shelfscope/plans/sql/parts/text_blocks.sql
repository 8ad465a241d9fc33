WITH files AS (
    SELECT file_id, string_split(regexp_replace(content, '\r\n?', chr(10), 'g'), '=== Category:')[2:] AS blocks
    FROM creative_files
), blocks AS (
    SELECT file_id, generate_subscripts(blocks, 1)::INTEGER AS block_no, string_split(unnest(blocks), '===') AS parts
    FROM files
)
SELECT file_id, block_no, {{strip: parts[1]}} AS category, {{strip: coalesce(parts[2], '')}} AS body FROM blocks
