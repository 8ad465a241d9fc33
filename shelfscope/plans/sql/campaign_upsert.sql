SELECT campaign_id, row_id, channel, seo_category, spend_usd, revenue_usd, cac_usd, roas, opportunity_score
FROM {{dated_metrics}}
WHERE is_latest AND campaign_id IS NOT NULL
