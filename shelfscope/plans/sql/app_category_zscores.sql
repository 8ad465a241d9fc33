WITH measured AS (
    SELECT * FROM (
        SELECT category, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating, reviews::DOUBLE AS reviews,
               installs::DOUBLE AS installs, price, size_mb
        FROM {{play_clean_strict}})
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (rating, reviews, installs, price, size_mb))
), baseline AS (
    SELECT metric, count(amount) AS n, avg(amount) AS mean,
           CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS std
    FROM measured GROUP BY metric
), means AS (
    SELECT category, metric, count(amount) AS value_count, avg(amount) AS category_mean FROM measured GROUP BY ALL
)
SELECT category, metric, value_count, CASE WHEN n > 1 THEN category_mean END AS metric_value,
       (metric_value - mean) / std AS z, {{confidence: z}} AS confidence
FROM means JOIN baseline USING (metric)
