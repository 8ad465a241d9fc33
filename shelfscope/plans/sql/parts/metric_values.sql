SELECT row_id, channel, seo_category, metric, metric_value
FROM {{campaign_metrics}}
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (opportunity_score, roas, cac_usd, ltv_per_install, repeat_rate))
