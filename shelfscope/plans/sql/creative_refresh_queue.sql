SELECT seo_category, CASE WHEN passes IS NULL THEN 'missing' ELSE 'off_limits' END AS reason, opportunity_score,
       file_id, block_no
FROM {{seo_category_insights}}
LEFT JOIN {{creative_blocks_merge}} AS newest ON newest.category = seo_category
LEFT JOIN {{creative_limit_check}} USING (file_id, block_no)
WHERE metric = 'opportunity_score' AND passes IS NOT TRUE
