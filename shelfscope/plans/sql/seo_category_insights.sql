WITH totals AS (
    SELECT seo_category,
           row_number() OVER (ORDER BY coalesce(sum(opportunity_score), 0) DESC, seo_category) AS category_rank,
           coalesce(sum(monthly_search_volume), 0) AS monthly_search_volume,
           avg(avg_position) AS avg_position,
           avg(conversion_rate) AS conversion_rate,
           coalesce(sum(opportunity_score), 0) AS opportunity_score,
           coalesce(sum(spend_usd), 0) AS total_spend_usd,
           coalesce(sum(revenue_usd), 0) AS total_revenue_usd
    FROM {{campaign_metrics}}
    WHERE seo_category IS NOT NULL
    GROUP BY seo_category
), measured AS {{metric_values}}, baseline AS (
    SELECT metric, count(metric_value) AS n, avg(metric_value) AS mean,
           CASE WHEN min(metric_value) = max(metric_value) THEN 1 ELSE stddev_pop(metric_value) END AS std
    FROM measured GROUP BY metric
), means AS (
    SELECT seo_category, metric, avg(metric_value) AS category_mean FROM measured GROUP BY ALL
)
SELECT seo_category, metric, totals.* EXCLUDE (seo_category),
       CASE WHEN n > 1 THEN category_mean END AS metric_value,
       (metric_value - mean) / std AS z,
       {{confidence: z}} AS confidence
FROM totals JOIN means USING (seo_category) JOIN baseline USING (metric)
