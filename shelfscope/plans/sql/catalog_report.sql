WITH apps AS {{unified_catalog}}, categories AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS line_no, category, count(*) AS app_count
    FROM apps WHERE category IS NOT NULL GROUP BY category
)
SELECT 'total' AS report_section, 1 AS line_no, NULL::VARCHAR AS category, count(*) AS app_count,
       'Total apps: ' || count(*) AS report_line
FROM apps
UNION ALL
SELECT 'categories', *, format('| {} | {} |', category, app_count) FROM categories WHERE line_no <= 10
