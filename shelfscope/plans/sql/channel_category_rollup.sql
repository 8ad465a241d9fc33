SELECT ['channel_category', 'channel', 'category', 'all'][grouping(channel, seo_category) + 1] AS grain,
       channel, seo_category, unnest({{funnel_sums}})
FROM {{campaign_metrics}}
GROUP BY CUBE (channel, seo_category)
