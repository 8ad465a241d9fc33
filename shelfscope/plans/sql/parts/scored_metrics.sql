SELECT unnest(['opportunity_score', 'roas', 'cac_usd', 'ltv_per_install', 'repeat_rate']) AS metric
