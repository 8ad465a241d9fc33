WITH typed AS (
    SELECT row_id, campaign_id, channel,
           {{number: spend_usd}} AS spend_usd,
           coalesce({{number: impressions}}, 0) AS impressions,
           coalesce({{number: clicks}}, 0) AS clicks,
           coalesce({{number: installs}}, 0) AS installs,
           {{number: signups}} AS signups,
           coalesce({{number: first_purchase}}, 0) AS first_purchase,
           coalesce({{number: repeat_purchase}}, 0) AS repeat_purchase,
           {{number: revenue_usd}} AS revenue_usd,
           seo_category,
           {{number: avg_position}} AS avg_position,
           {{number: monthly_search_volume}} AS monthly_search_volume,
           {{number: conversion_rate}} AS conversion_rate
    FROM campaigns
)
SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       installs / nullif(clicks, 0) AS cvr_click_to_install,
       CASE WHEN first_purchase > 0 THEN first_purchase ELSE installs END AS conversions_for_cac,
       spend_usd / nullif(conversions_for_cac, 0) AS cac_usd,
       revenue_usd / nullif(spend_usd, 0) AS roas,
       revenue_usd / nullif(installs, 0) AS ltv_per_install,
       repeat_purchase / nullif(first_purchase, 0) AS repeat_rate,
       monthly_search_volume * coalesce(conversion_rate, 0) / nullif(coalesce(avg_position + 1, 1), 0)
           AS opportunity_score
FROM typed
