SELECT reply_id, app,
       coalesce(failure IS NULL AND prompt <> '' AND starts_with(reply, prompt), false) AS echoed,
       CASE WHEN echoed THEN substr(reply, length(prompt) + 1) WHEN failure IS NULL THEN reply END AS completion,
       CASE WHEN completion IS NULL THEN 'failed' WHEN {{strip: completion}} = '' THEN 'empty' ELSE 'ok' END AS outcome
FROM model_replies
