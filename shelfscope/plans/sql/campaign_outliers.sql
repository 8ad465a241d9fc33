SELECT row_id, metric, seo_category, metric_value,
       avg(metric_value) OVER peers AS category_mean,
       stddev_pop(metric_value) OVER peers AS category_std,
       (metric_value - category_mean) / nullif(category_std, 0) AS z
FROM {{metric_values}}
WHERE seo_category IS NOT NULL
WINDOW peers AS (PARTITION BY seo_category, metric)
QUALIFY abs(z) > 3.000001 AND min(metric_value) OVER peers < max(metric_value) OVER peers
