SELECT row_id, campaign_id, channel, seo_category, opportunity_score, roas, cac_usd, ltv_per_install, repeat_rate
FROM {{campaign_metrics}}
WHERE seo_category = (
    SELECT seo_category FROM campaigns WHERE seo_category IS NOT NULL
    GROUP BY seo_category ORDER BY count(*) DESC, seo_category LIMIT 1)
