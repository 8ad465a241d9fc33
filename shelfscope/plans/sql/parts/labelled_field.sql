coalesce({{strip: [line[length($1) + 1:] FOR line IN lines IF starts_with(lower(line), $1)][-1]}}, '')
