"""DuckDB SQL reference implementations of the same-named jobs at default settings, for independent verification."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

INNER_PRODUCT_MATCHES = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

LINES_DEDUPLICATED = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), widespread AS (
    SELECT content, min(doc_id) AS first_id
    FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 5
), cleaned AS (
    SELECT doc_id, count(w.content) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (w.content IS NULL), '') AS text
    FROM lines l LEFT JOIN widespread w ON l.content = w.content AND doc_id <> first_id
    GROUP BY doc_id
)
SELECT doc_id, c.text, coalesce(c.removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned c USING (doc_id)
"""

# DuckDB has no CRC-32 function, so it is computed bit by bit; 3988292384 is the reflected polynomial.
IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark
), words AS MATERIALIZED (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), spelt AS (
    SELECT word, encode(word)::BIT AS bits FROM (SELECT DISTINCT word FROM words)
), buckets AS MATERIALIZED (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(bits, xor(place, 7)::INT)::BIGINT FOR place IN range(bit_length(bits))],
        lambda crc, input: xor(crc >> 1, (xor(crc, input) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM spelt
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
    FROM words JOIN buckets USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM words JOIN buckets USING (word) JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
), scores AS (
    SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight, coalesce(weight, 0)
        + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
), places AS (
    SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
        10 * count(*) FILTER (n_features >= 20) OVER () // 100 AS drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, CASE WHEN n_features >= 20 AND place <= drawn THEN place END AS rank
FROM places
"""
