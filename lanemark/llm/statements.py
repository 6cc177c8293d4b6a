"""Reference DuckDB SQL for testing the corpus queries, written for clarity rather than performance."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

REPEATED_SUBSTRINGS_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
places AS (
    SELECT doc_id, place, content[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM texts)
),
judged AS (
    SELECT *, octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS is_repeat FROM places
),
covered AS (
    SELECT doc_id, place, string[1:1] AS byte,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM judged
),
bytes AS (SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND NOT follows) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, found.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, found.vector)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS found ON query.vec_id <> found.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

WORD_BASELINE_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS token FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))])
            AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT common.doc_id, partner
    FROM common JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * shared >= 90 * (one.size + other.size - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
