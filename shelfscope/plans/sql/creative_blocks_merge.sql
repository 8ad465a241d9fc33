SELECT category, body, file_id, block_no, count(*) OVER (PARTITION BY category) AS version_count
FROM {{text_blocks}}
WHERE category <> '' AND body <> ''
QUALIFY row_number() OVER (PARTITION BY category ORDER BY file_id DESC, block_no DESC) = 1
