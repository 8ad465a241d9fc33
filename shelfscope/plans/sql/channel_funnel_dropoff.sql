WITH totals AS (
    SELECT channel, measure_order AS stage_order, stage, coalesce(sum(amount), 0) AS stage_total,
           sum(coalesce(sum(amount), 0)) OVER (PARTITION BY stage) AS overall_total
    FROM {{funnel_values}} JOIN {{funnel_measures}} USING (measure)
    WHERE stage IS NOT NULL
    GROUP BY channel, measure_order, stage
)
SELECT channel, stage_order, stage, stage_total,
       stage_total / nullif(lag(stage_total) OVER funnel, 0) AS step_rate,
       overall_total / nullif(lag(overall_total) OVER funnel, 0) AS overall_step_rate
FROM totals
WHERE channel IS NOT NULL
WINDOW funnel AS (PARTITION BY channel ORDER BY stage_order)
