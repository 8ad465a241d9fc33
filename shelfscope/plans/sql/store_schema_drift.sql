WITH calls AS (
    SELECT fetch_id, date_trunc('month', fetched_at)::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS month_calls
    FROM {{store_calls}} WHERE record IS NOT NULL
)
SELECT month_start, field_path, json_type, count(*) AS payload_count, count(*) / month_calls AS payload_share,
       month_start = min(month_start) OVER (PARTITION BY field_path, json_type) AS is_new
FROM {{store_payload_flatten}} JOIN calls USING (fetch_id)
GROUP BY month_start, month_calls, field_path, json_type
