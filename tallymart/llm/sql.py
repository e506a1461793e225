"""DuckDB reference queries that the tests use to verify the output of some corpus jobs."""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

WORDS_KEPT_AFTER_REPEATS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS phrase
    FROM words
), judged AS (
    SELECT *, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
