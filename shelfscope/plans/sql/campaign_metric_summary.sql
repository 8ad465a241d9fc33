SELECT metric, count(metric_value) AS value_count, avg(metric_value) AS mean_value,
       stddev_pop(metric_value) AS std_value
FROM {{scored_metrics}} LEFT JOIN {{metric_values}} USING (metric)
GROUP BY metric
