WITH monthly AS (
    SELECT seo_category, date_trunc('month', reported_at)::DATE AS month_start, count(*) AS row_count,
           coalesce(sum(opportunity_score), 0) AS opportunity_score
    FROM {{dated_metrics}}
    WHERE seo_category IS NOT NULL AND reported_at IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY opportunity_score DESC, seo_category) AS month_rank
    FROM monthly
)
SELECT ranked.*, earlier.opportunity_score AS previous_score, earlier.month_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.seo_category = ranked.seo_category AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
