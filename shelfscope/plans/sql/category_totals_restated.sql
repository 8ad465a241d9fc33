WITH totals AS (
    SELECT seo_category,
           count(*) AS all_rows,
           count(*) FILTER (is_current) AS current_rows,
           coalesce(sum(spend_usd), 0) AS all_spend_usd,
           coalesce(sum(spend_usd) FILTER (is_current), 0) AS current_spend_usd,
           coalesce(sum(opportunity_score), 0) AS all_opportunity,
           coalesce(sum(opportunity_score) FILTER (is_current), 0) AS current_opportunity
    FROM (SELECT *, is_latest OR campaign_id IS NULL AS is_current FROM {{dated_metrics}})
    WHERE seo_category IS NOT NULL
    GROUP BY seo_category
)
SELECT *,
       row_number() OVER (ORDER BY all_opportunity DESC, seo_category) AS all_rank,
       row_number() OVER (ORDER BY current_opportunity DESC, seo_category) AS current_rank
FROM totals
