WITH fields AS (
    SELECT * EXCLUDE (lines),
           {{labelled_field: 'headlines:'}} AS headlines, {{labelled_field: 'meta:'}} AS meta,
           {{labelled_field: 'pdp:'}} AS pdp
    FROM (SELECT *, [{{strip: line}} FOR line IN string_split(body, chr(10))] AS lines FROM $1)
), pieces AS (
    SELECT *, CASE WHEN regexp_matches(headlines, '"[^"]*"') THEN regexp_extract_all(headlines, '"([^"]*)"', 1)
                   ELSE string_split(headlines, ',') END AS pieces
    FROM fields
), singles AS (
    SELECT *, list_distinct([{{strip: piece}} FOR piece IN pieces IF {{strip: piece}} <> '']) AS singles FROM pieces
)
SELECT * EXCLUDE (headlines, meta, pdp, pieces, singles),
       length(singles)::INTEGER AS headline_count,
       coalesce(list_max([length(regexp_extract_all(single, '[^\t-\r\x85\pZ]+')) FOR single IN singles]), 0)::INTEGER
           AS longest_headline_words,
       (length(meta) - CASE WHEN meta LIKE '"%"' THEN 2 ELSE 0 END)::INTEGER AS meta_chars,
       pdp NOT IN ('', '""') AS has_pdp,
       headline_count = 3 AND longest_headline_words <= 12 AND meta_chars BETWEEN 1 AND 160 AND has_pdp AS passes
FROM singles
