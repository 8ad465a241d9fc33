SELECT reported_at::DATE AS report_date, channel, unnest({{funnel_sums}})
FROM {{dated_metrics}}
WHERE reported_at IS NOT NULL AND channel IS NOT NULL
GROUP BY report_date, channel
