SELECT request_id, requests.app_id, fetch_id, epoch_us(fetched_at) - epoch_us(requested_at) AS wait_micros
FROM store_requests AS requests
LEFT JOIN (SELECT * FROM store_responses WHERE http_status = 200) AS calls
    ON calls.app_id = requests.app_id AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
WHERE requests.app_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, fetch_id) = 1
