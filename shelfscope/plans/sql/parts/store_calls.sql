WITH parsed AS (
    SELECT DISTINCT fetch_id, app_id, fetched_at, http_status,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM store_responses
), records AS (
    SELECT * EXCLUDE (document), CASE WHEN json_type(document) = 'OBJECT' THEN document END AS record FROM parsed
)
SELECT *, unnest({{store_listing}}) FROM records
