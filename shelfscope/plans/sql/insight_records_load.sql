SELECT * EXCLUDE (bullets), coalesce(length(bullets), 0)::INTEGER AS bullet_count FROM {{insight_records}}
