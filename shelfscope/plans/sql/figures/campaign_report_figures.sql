WITH ranked AS (
    SELECT category_rank AS entry_no, * FROM {{seo_category_insights}} WHERE metric = 'opportunity_score'
)
SELECT 'summary' AS report_section, 1 AS entry_no, count(*) AS row_count FROM campaigns
UNION ALL BY NAME
SELECT 'opportunities' AS report_section, entry_no, seo_category, opportunity_score, monthly_search_volume, avg_position
FROM ranked WHERE entry_no <= 10
UNION ALL BY NAME
SELECT 'recommendations' AS report_section, entry_no, seo_category, opportunity_score, confidence
FROM ranked WHERE entry_no <= 3
UNION ALL BY NAME
SELECT 'creatives' AS report_section, entry_no, seo_category FROM ranked WHERE entry_no <= 3
