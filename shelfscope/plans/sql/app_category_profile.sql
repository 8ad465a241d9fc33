WITH apps AS (
    SELECT *, greatest(installs, 0)::DOUBLE AS reach FROM {{play_clean_strict}}
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id) = 1
)
SELECT category, count(*) AS app_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (price > 0) / count(*) AS paid_share,
       avg(price) FILTER (price > 0) AS mean_paid_price,
       median(size_mb) AS median_size_mb,
       sum(reach) AS total_installs,
       list_sum(max(reach, 10)) / nullif(total_installs, 0) AS top10_install_share
FROM apps
GROUP BY category
