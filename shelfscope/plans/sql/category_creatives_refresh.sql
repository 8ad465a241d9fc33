WITH stored_copy AS (
    SELECT category, body FROM {{creative_blocks_merge}}
), replies AS (
    SELECT category, split_part(
        'headlines: "Shop ' || category || '", "Try ' || category || '", "Love ' || category || '"' || chr(10)
        || 'meta: ' || repeat(category, 10) || chr(10) || 'pdp: ' || category, '===', 1) AS body
    FROM (SELECT DISTINCT {{strip: seo_category}} AS category FROM campaigns)
    WHERE category <> '' AND NOT regexp_matches(category, '===|\r|\n')
)
SELECT category,
       CASE WHEN reply.body IS NULL THEN NULL WHEN earlier.body IS NULL THEN 'missing'
            WHEN NOT earlier.passes THEN 'breaks_limit' END AS refresh_reason,
       CASE WHEN refresh_reason IS NULL THEN 'kept' WHEN reply.passes THEN 'accepted' ELSE 'rejected' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN reply.body ELSE earlier.body END AS body
FROM {{limits_of_bodies: stored_copy}} AS earlier FULL JOIN {{limits_of_bodies: replies}} AS reply USING (category)
