coalesce({{truncate: {{number: translate($1, ',+', '')}}}}, 0)
