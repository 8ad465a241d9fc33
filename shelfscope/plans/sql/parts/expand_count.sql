coalesce({{truncate: {{suffixed_number: {{strip: replace(upper($1), ',', '')}}}}}}, 0)
