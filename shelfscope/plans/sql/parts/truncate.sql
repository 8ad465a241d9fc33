TRY_CAST(trunc($1) AS BIGINT)
