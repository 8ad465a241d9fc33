WITH sums AS (
    SELECT seo_category, campaign_id, count(*) AS row_count, sum(opportunity_score) AS campaign_opportunity,
           sum(sum(opportunity_score)) OVER (PARTITION BY seo_category) AS category_total
    FROM {{campaign_metrics}}
    WHERE seo_category IS NOT NULL AND opportunity_score IS NOT NULL
    GROUP BY seo_category, campaign_id
)
SELECT seo_category,
       row_number() OVER (PARTITION BY seo_category ORDER BY campaign_opportunity DESC, campaign_id)::INTEGER
           AS campaign_rank,
       campaign_id, row_count, campaign_opportunity,
       campaign_opportunity / nullif(category_total, 0) AS category_share
FROM sums
WHERE campaign_id IS NOT NULL
QUALIFY campaign_rank <= 3
