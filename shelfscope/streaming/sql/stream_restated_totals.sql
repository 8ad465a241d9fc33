SELECT seo_category, count(*) AS campaign_count, coalesce(sum(spend_usd), 0) AS total_spend_usd,
       coalesce(sum(revenue_usd), 0) AS total_revenue_usd, coalesce(sum(opportunity_score), 0) AS opportunity_score
FROM {{campaign_upsert}}
WHERE seo_category IS NOT NULL
GROUP BY seo_category
