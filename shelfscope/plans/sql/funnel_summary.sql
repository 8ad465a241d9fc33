SELECT measure, measure_order, stage, coalesce(sum(amount), 0) AS total,
       format('{:,}', round_even(total, 0)::HUGEINT) AS total_text
FROM {{funnel_measures}} LEFT JOIN {{funnel_values}} USING (measure)
GROUP BY measure, measure_order, stage
