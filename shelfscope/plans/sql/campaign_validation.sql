SELECT row_id, column_name,
       CASE WHEN raw_value IS NULL THEN CASE WHEN column_name NOT IN ('installs', 'signups') THEN 'missing' END
            WHEN column_name = 'seo_category' THEN NULL
            WHEN {{number: raw_value}} IS NULL THEN 'not_a_number'
            WHEN {{number: raw_value}} < 0 THEN 'negative' END AS problem,
       raw_value
FROM campaigns
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    seo_category, spend_usd, impressions, clicks, installs, signups, first_purchase, repeat_purchase, revenue_usd,
    avg_position, monthly_search_volume, conversion_rate))
WHERE problem IS NOT NULL
