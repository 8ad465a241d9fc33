SELECT nullif(seo_category, '') AS seo_category, avg_position, monthly_search_volume FROM {{campaign_metrics}}
