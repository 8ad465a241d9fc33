WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY rating DESC, record_no)::INTEGER AS app_rank,
           list_concat(['### ' || app], ['- ' || bullet FOR bullet IN bullets],
                       ['- Confidence: ' || {{truncate: confidence * 100}} || '%']) AS details
    FROM {{insight_records}}
    QUALIFY app_rank <= 10
)
SELECT file_id, 'table' AS report_section, app_rank, 1 AS line_no, app,
       format('| {} | {} | {} | {:,} | {:,} | ${:.2f} |', app, category, rating::VARCHAR, reviews, installs, price)
           AS report_line
FROM best
UNION ALL
SELECT file_id, 'details', app_rank, generate_subscripts(details, 1)::INTEGER, app, unnest(details) FROM best
