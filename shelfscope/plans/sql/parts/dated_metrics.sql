SELECT metrics.*, campaigns.reported_at,
       row_number() OVER (
           PARTITION BY metrics.campaign_id ORDER BY reported_at DESC NULLS LAST, row_id DESC) = 1 AS is_latest
FROM {{campaign_metrics}} AS metrics JOIN campaigns USING (row_id)
