SELECT *,
       first(seo_category) OVER (family ORDER BY row_count DESC, seo_category) AS usual_spelling,
       sum(opportunity_score) OVER family AS combined_opportunity
FROM (
    SELECT seo_category, count(*) AS row_count, coalesce(sum(opportunity_score), 0) AS opportunity_score
    FROM {{campaign_metrics}} GROUP BY seo_category)
WINDOW family AS (PARTITION BY {{match_key: seo_category}})
QUALIFY seo_category <> usual_spelling
