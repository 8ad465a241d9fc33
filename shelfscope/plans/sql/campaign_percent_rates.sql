WITH rates AS (
    SELECT row_id,
           coalesce(contains(conversion_rate, '%'), false) AS was_percent,
           CASE WHEN was_percent THEN {{number: trim(conversion_rate, '%')}} / 100
                ELSE {{number: conversion_rate}} END AS rate,
           {{number: monthly_search_volume}} AS volume,
           coalesce({{number: avg_position}} + 1, 1) AS divisor
    FROM campaigns
)
SELECT row_id, was_percent, rate AS conversion_rate,
       volume * coalesce(rate, 0) / nullif(divisor, 0) AS opportunity_score
FROM rates
