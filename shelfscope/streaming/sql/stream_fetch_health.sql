SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INTEGER AS fetch_hour, count(*) AS call_count,
       count(app) AS good_calls,
       count(*) FILTER (http_status = 200 AND app IS NULL) AS bad_bodies,
       count(*) FILTER (http_status = 429) AS throttled_calls,
       call_count - good_calls - bad_bodies - throttled_calls AS other_failures,
       (call_count - good_calls) / call_count AS failure_rate
FROM {{store_calls}}
GROUP BY fetch_date, fetch_hour
