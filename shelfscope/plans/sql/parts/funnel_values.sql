SELECT channel, measure, amount
FROM {{campaign_metrics}}
UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    impressions, clicks, installs, signups, first_purchase, repeat_purchase, spend_usd, revenue_usd))
