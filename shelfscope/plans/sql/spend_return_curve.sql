SELECT row_id, roas, row_number() OVER curve AS roas_rank,
       sum(spend_usd) OVER curve AS cumulative_spend_usd,
       sum(revenue_usd) OVER curve AS cumulative_revenue_usd,
       cumulative_spend_usd / sum(spend_usd) OVER () AS spend_share
FROM {{campaign_metrics}}
WHERE spend_usd > 0 AND revenue_usd IS NOT NULL
WINDOW curve AS (ORDER BY roas DESC, row_id)
