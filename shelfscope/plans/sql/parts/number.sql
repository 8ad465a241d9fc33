CASE WHEN regexp_full_match($1, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
      AND isfinite(TRY_CAST($1 AS DOUBLE))
     THEN TRY_CAST($1 AS DOUBLE) END
