SELECT row_id, campaign_id, channel, seo_category, ctr, cvr_click_to_install, conversions_for_cac, cac_usd, roas,
       ltv_per_install, repeat_rate, opportunity_score
FROM {{campaign_metrics}}
