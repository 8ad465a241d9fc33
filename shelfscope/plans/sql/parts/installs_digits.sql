TRY_CAST(regexp_extract(translate($1, ',+', ''), '[0-9]+') AS BIGINT)
