"""Dictionary lookups and term weighting for a text corpus. Every operator reads whole documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    nvl,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from holdfast.functions.literals import map_literal
from holdfast.functions.text import (
    WORD,
    WORD_WITH_APOSTROPHE,
    dictionary_form,
    interleave,
    matches,
    count_sorted_terms,
    tokens,
)
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import add_row_numbers
from holdfast.storage.scratch import materialize

MAX_INLINE_ENTRIES = 256
UNKNOWN_PART_OF_SPEECH = "X"


def with_replacements(
    df: DataFrame,
    key: str,
    dictionary_df: DataFrame,
    normalize: Callable[[Column], Column] = lambda token: token,
    inline_limit: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add ``replacements``: the dictionary value for each token in the ``pieces`` array, or null if unmatched.

    ``dictionary_df`` maps a unique ``entry`` to its ``replacement``. A small dictionary is inlined in the query plan
    to avoid a shuffle. A larger one is joined to the exploded tokens, and the matches are joined back on ``key``.
    """
    head_rows = dictionary_df.take(inline_limit + 1)
    if len(head_rows) <= inline_limit:
        lookup_map = map_literal(
            {row.entry: row.replacement for row in head_rows}, "string", "string"
        )
        return df.withColumn(
            "replacements",
            transform("pieces", lambda token: lookup_map[normalize(token)]),
        )

    tokens_df = df.select(key, posexplode_outer("pieces").alias("index", "entry"))
    matches_df = (
        lookup_join(
            tokens_df.withColumn("entry", normalize(col("entry"))),
            dictionary_df,
            "entry",
            "inner",
        )
        .groupBy(key)
        .agg(
            map_from_entries(collect_list(struct("index", "replacement"))).alias("hits")
        )
    )
    replacements = transform("pieces", lambda _, index: col("hits")[index])
    return (
        df.join(matches_df, key, "left")
        .withColumn("replacements", replacements)
        .drop("hits")
    )


def with_expanded_contractions(
    df: DataFrame,
    key: str,
    text_col: str,
    contractions_df: DataFrame,
    inline_limit: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add ``expanded``, the text with each listed contraction expanded, and ``replaced_count``.

    Matching is whole-word, case-insensitive and accepts either apostrophe. All other characters are preserved.
    """
    dictionary_df = contractions_df.select(
        col("contraction").alias("entry"), col("expansion").alias("replacement")
    )
    word_pattern = (
        WORD_WITH_APOSTROPHE
        if dictionary_df.filter(~col("entry").contains("'")).isEmpty()
        else WORD
    )
    tokenized_df = df.withColumn("pieces", matches(col(text_col), word_pattern))
    return with_replacements(
        tokenized_df, key, dictionary_df, dictionary_form, inline_limit
    ).select(
        *df.columns,
        interleave(
            split(text_col, word_pattern), zip_with("replacements", "pieces", nvl)
        ).alias("expanded"),
        zeroifnull(array_size(array_compact("replacements"))).alias("replaced_count"),
    )


def normalize_stop_words(stop_words_df: DataFrame) -> DataFrame:
    """Lowercase and deduplicate manually maintained stop word lists into a ``token`` column."""
    return stop_words_df.select(lower("word").alias("token")).dropna().distinct()


def filter_stop_words(
    df: DataFrame,
    key: str,
    text_col: str,
    stop_words_df: DataFrame,
    inline_limit: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Remove stop words from each document, preserving token order, and count the kept and removed tokens."""
    dictionary_df = normalize_stop_words(stop_words_df).select(
        col("token").alias("entry"), lit("").alias("replacement")
    )
    tokenized_df = df.select(key, tokens(text_col).alias("pieces"))
    marked_df = with_replacements(
        tokenized_df, key, dictionary_df, inline_limit=inline_limit
    )
    filtered_tokens = array_compact(
        zip_with(
            "pieces",
            "replacements",
            lambda token, replacement: when(replacement.isNull(), token),
        )
    )
    return marked_df.withColumn("kept", filtered_tokens).select(
        key,
        array_join("kept", " ").alias("kept_text"),
        zeroifnull(array_size("kept")).alias("kept_count"),
        zeroifnull(array_size("pieces") - array_size("kept")).alias("removed_count"),
    )


def explode_tokens(df: DataFrame, key: str, token_array: Column) -> DataFrame:
    """Return one row per token of each document, with its 1-based token_position."""
    exploded_df = df.select(
        key, posexplode(token_array).alias("token_position", "token")
    )
    return exploded_df.withColumn("token_position", col("token_position") + 1)


def with_lemma_and_pos(tokens_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Add each token's most frequent ``lemma`` and ``pos``. An unknown token's lemma defaults to the token itself."""
    sort_key = struct(
        (-col("frequency").cast("bigint")).alias("rarity"), "pos", "lemma"
    )
    most_frequent_df = lexicon_df.groupBy(col("word").alias("token")).agg(
        F.min(sort_key).alias("reading")
    )
    lookup_df = materialize(
        most_frequent_df.select("token", "reading.lemma", "reading.pos")
    )
    return lookup_join(tokens_df, lookup_df, "token").select(
        *tokens_df.columns,
        coalesce("lemma", "token").alias("lemma"),
        coalesce("pos", lit(UNKNOWN_PART_OF_SPEECH)).alias("pos"),
    )


def count_tokens(df: DataFrame, key: str, token_array: Column) -> DataFrame:
    """Return the term_count of each ``term`` per document, computed within each row to avoid a shuffle."""
    return df.select(key, sort_array(token_array).alias("sorted")).select(
        key, inline(count_sorted_terms(col("sorted")))
    )


def count_terms(occurrences_df: DataFrame, key: str, term_col: str) -> DataFrame:
    """Count terms per document from one row per occurrence. Materialized because vocabulary and weights both read it."""
    return materialize(
        occurrences_df.groupBy(key, col(term_col).alias("term")).agg(
            count("*").alias("term_count")
        )
    )


def vocabulary(document_terms_df: DataFrame, min_documents: int = 2) -> DataFrame:
    """Return the terms that appear in at least ``min_documents`` documents, given one row per document and ``term``.

    Each term has a doc_count and a term_index assigned in code point order.
    """
    doc_counts_df = document_terms_df.groupBy("term").agg(count("*").alias("doc_count"))
    vocabulary_df, _ = add_row_numbers(
        doc_counts_df.filter(col("doc_count") >= min_documents), ["term"], "term_index"
    )
    return vocabulary_df


def with_tf_idf(
    term_counts_df: DataFrame, vocabulary_df: DataFrame, num_documents: int
) -> DataFrame:
    """Filter term counts to the vocabulary and add ``tf_idf``, using smoothed inverse document frequency."""
    idf = log((num_documents + 1) / (col("doc_count") + 1))
    return lookup_join(term_counts_df, vocabulary_df, "term", "inner").withColumn(
        "tf_idf", col("term_count") * idf
    )
