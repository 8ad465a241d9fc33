CASE right($1, 1)
    WHEN 'M' THEN {{number: left($1, -1)}} * 1e6
    WHEN 'K' THEN {{number: left($1, -1)}} * 1e3
    ELSE {{number: $1}} END
