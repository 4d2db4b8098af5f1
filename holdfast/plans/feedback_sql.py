"""DuckDB SQL reference queries for the text jobs."""

_TOKENS = r"regexp_extract_all(lower(body), '[\p{L}\p{M}\p{N}]+')"
_TEXT_SEGMENTS = (
    r"regexp_extract_all(body, '[\p{L}\p{M}]+([''’][\p{L}\p{M}]+)*|[^\p{L}\p{M}]+')"
)
_STOP_WORDS = "(SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)"
_LEXICON_LOOKUP = """(
    SELECT word AS token, lemma, pos FROM lexicon
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY frequency DESC, pos, lemma) = 1)"""


def _clean_words_sql(text_expr: str) -> str:
    return rf"""flatten([regexp_extract_all(word, '[\p{{L}}\p{{M}}]+')
                         FOR word IN regexp_split_to_array(lower({text_expr}), '[\p{{Z}}\t-\r\x{{85}}]+')
                         IF NOT regexp_matches(word, 'https?://|www\.|\p{{N}}')])"""


def _tf_idf_sql(terms_query: str) -> str:
    return f"""
        SELECT feedback_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, term_count, doc_count,
               term_count * ln(((SELECT count(*) FROM customer_feedback) + 1) / (doc_count + 1)) AS tf_idf
        FROM (SELECT feedback_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count
              FROM ({terms_query}) GROUP BY feedback_id, term)
        WHERE doc_count >= 2"""


EXPAND_CONTRACTIONS = f"""
    SELECT feedback_id, coalesce(string_agg(coalesce(expansion, piece), '' ORDER BY place), body) AS expanded,
           count(expansion)::INT AS replaced_count
    FROM customer_feedback
    LEFT JOIN (SELECT feedback_id, unnest({_TEXT_SEGMENTS}) AS piece, generate_subscripts({_TEXT_SEGMENTS}, 1) AS place
               FROM customer_feedback) USING (feedback_id)
    LEFT JOIN contractions ON contraction = replace(lower(piece), '’', '''')
    GROUP BY feedback_id, body"""

CLEAN_TEXT = f"""
    SELECT feedback_id,
           CASE WHEN body IS NOT NULL THEN coalesce(array_to_string({_clean_words_sql("body")}, ' '), '') END AS cleaned
    FROM customer_feedback"""

TOKENIZE_TEXT = f"""
    SELECT feedback_id, generate_subscripts({_TOKENS}, 1)::INT AS token_position, unnest({_TOKENS}) AS token
    FROM customer_feedback"""

REMOVE_STOPWORDS = f"""
    SELECT feedback_id,
           CASE WHEN body IS NOT NULL THEN
               coalesce(string_agg(token, ' ' ORDER BY token_position) FILTER (NOT is_stop), '') END AS kept_text,
           count(*) FILTER (NOT is_stop)::INT AS kept_count, count(*) FILTER (is_stop)::INT AS removed_count
    FROM customer_feedback
    LEFT JOIN (SELECT *, token IN {_STOP_WORDS} AS is_stop FROM ({TOKENIZE_TEXT})) USING (feedback_id)
    GROUP BY feedback_id, body"""

LEXICON_ANNOTATE = f"""
    SELECT feedback_id, token_position, token, coalesce(lemma, token) AS lemma, coalesce(pos, 'X') AS pos
    FROM ({TOKENIZE_TEXT}) LEFT JOIN {_LEXICON_LOOKUP} USING (token)"""

VECTORIZE_TEXT = _tf_idf_sql(
    f"SELECT feedback_id, token AS term FROM ({TOKENIZE_TEXT})"
)

_LEMMAS = f"""
    SELECT feedback_id, coalesce(lemma, token) AS term
    FROM (SELECT feedback_id, unnest({_clean_words_sql("expanded")}) AS token FROM ({EXPAND_CONTRACTIONS}))
    LEFT JOIN {_LEXICON_LOOKUP} USING (token) WHERE token NOT IN {_STOP_WORDS}"""
PREPROCESS_FEEDBACK = f"SELECT * EXCLUDE (term_index) FROM ({_tf_idf_sql(_LEMMAS)})"
