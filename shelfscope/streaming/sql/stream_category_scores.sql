SELECT seo_category, category_rank, row_count, opportunity_score, z, confidence
FROM {{seo_category_insights}}
JOIN (SELECT seo_category, count(*) AS row_count FROM campaigns GROUP BY seo_category) USING (seo_category)
WHERE metric = 'opportunity_score'
