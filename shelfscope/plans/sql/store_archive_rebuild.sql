WITH archived AS (
    SELECT app, 'lookup' AS origin, app_id AS source_id, 1 AS record_no, category, rating, reviews, installs, price,
           app_type, (record ->> '$.developer.name') AS developer_name
    FROM {{latest_answers}}
    UNION ALL
    SELECT app, 'dump', file_id, record_no, category, rating, reviews, installs, price, app_type, developer_name
    FROM {{store_dump_clean}}
)
SELECT *, count(*) FILTER (origin = 'lookup') OVER (PARTITION BY app) AS lookup_records,
       count(*) FILTER (origin = 'dump') OVER (PARTITION BY app) AS dump_records
FROM archived
WHERE app IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app ORDER BY origin = 'dump', source_id DESC, record_no DESC) = 1
