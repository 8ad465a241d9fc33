SELECT reply_id, generate_subscripts(bullets, 1)::INTEGER AS bullet_no, app, unnest(bullets) AS bullet
FROM (SELECT *, {{bullets: reply}} AS bullets FROM model_replies WHERE failure IS NULL)
