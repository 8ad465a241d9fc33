SELECT channel, count(*) AS row_count, count(DISTINCT campaign_id) AS campaign_count,
       coalesce(sum(spend_usd), 0) AS total_spend_usd,
       coalesce(sum(revenue_usd), 0) AS total_revenue_usd,
       sum(clicks) / nullif(sum(impressions), 0) AS pooled_ctr,
       sum(spend_usd) / nullif(sum(conversions_for_cac) FILTER (spend_usd IS NOT NULL), 0) AS pooled_cac_usd,
       sum(revenue_usd) FILTER (spend_usd IS NOT NULL) / nullif(sum(spend_usd) FILTER (revenue_usd IS NOT NULL), 0)
           AS pooled_roas,
       avg(ctr) AS mean_ctr, avg(cac_usd) AS mean_cac_usd, avg(roas) AS mean_roas
FROM {{campaign_metrics}}
WHERE channel IS NOT NULL
GROUP BY channel
