SELECT row_id, campaign_id, lag(row_id) OVER history AS previous_row_id,
       seo_category, lag(seo_category) OVER history AS previous_category,
       spend_usd, lag(spend_usd) OVER history AS previous_spend_usd,
       revenue_usd, lag(revenue_usd) OVER history AS previous_revenue_usd
FROM {{dated_metrics}}
WHERE campaign_id IS NOT NULL
WINDOW history AS (PARTITION BY campaign_id ORDER BY reported_at NULLS FIRST, row_id)
QUALIFY previous_row_id IS NOT NULL
    AND (seo_category IS DISTINCT FROM previous_category
         OR spend_usd IS DISTINCT FROM previous_spend_usd
         OR revenue_usd IS DISTINCT FROM previous_revenue_usd)
