"""DuckDB reference queries for the model-independent outputs of the corpus jobs, used to verify the jobs in tests."""

import string


def _tokenize_sql(pattern: str) -> str:
    lowercase_sql = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_WORDS_SQL = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TOKENS_SQL = _tokenize_sql(r"[^\x20\x09-\x0D]+")
# One row per word in the docs table, with its position and the n-gram of up to ten words starting there.
_PASSAGES_SQL = """(
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs)
) AS passages (doc_id, place, ahead)"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
               unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
        FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
              FROM (SELECT *, ahead[:size] AS passage FROM {_PASSAGES_SQL}, (SELECT DISTINCT size FROM windows))
              JOIN windows USING (passage, size))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

LICENSE_MENTIONS = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    places AS (
        SELECT doc_id, place,
               CASE WHEN ahead[:4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                    WHEN ahead[:2] = ['apache', 'license'] THEN 'apache' WHEN ahead[:2] = ['cc', 'by'] THEN 'cc-by'
                    WHEN ahead[:2] = ['mit', 'license'] THEN 'mit' END AS label
        FROM {_PASSAGES_SQL})
    SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM docs)
    LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL"""

SOURCE_SIZES = f"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_TOKENS_SQL}) AS size FROM documents)"""

SECRET_COUNTS = """
    SELECT doc_id,
           len([v FOR v IN regexp_extract_all(
               text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2)
               IF len(v) >= 6]) AS n_assign,
           len([v FOR v IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF len(v) >= 20]) AS n_access,
           len([v FOR v IN regexp_extract_all(text, '[0-9a-f]+') IF len(v) >= 24]) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)"""
