"""DuckDB reference SQL for the corpus queries, or for the model-independent parts of their results."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


SHINGLE_COMPONENTS = f"""
WITH RECURSIVE
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id) AS n,
            concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead) AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT doc_id, {_words(_LOWERCASE_TEXT)} AS words FROM documents)
        ) WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    ) WHERE place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other, shared = a.size AND shared = b.size AS equal
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reached(doc_id, via) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = via
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    coalesce((SELECT min(other) FROM links WHERE one = doc_id AND equal), doc_id) AS representative
FROM (SELECT doc_id, min(via) AS component_id FROM reached GROUP BY doc_id) LEFT JOIN sizes USING (doc_id)
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_words("text")}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

TRAINING_TOKEN_COUNTS = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_words(_LOWERCASE_TEXT)}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL ORDER BY doc_id
"""
