SELECT seo_category, category_rank, opportunity_score
FROM {{seo_category_insights}}
WHERE metric = 'opportunity_score' AND category_rank <= 3
