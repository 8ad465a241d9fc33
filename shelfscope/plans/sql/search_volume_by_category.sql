SELECT row_number() OVER (ORDER BY total_volume DESC, seo_category NULLS LAST) AS volume_rank, *
FROM (
    SELECT seo_category, count(*) AS row_count, coalesce(sum(monthly_search_volume), 0) AS total_volume
    FROM {{campaign_metrics}} GROUP BY seo_category)
