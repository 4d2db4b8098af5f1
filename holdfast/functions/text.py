"""Unicode-aware text cleaning and tokenisation. Accents are neither removed nor normalised."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

LETTERS = r"\p{L}\p{M}"
WHITE_SPACE = r"\p{IsWhite_Space}"

# A word is a maximal run of letters, optionally with single apostrophes between letters.
WORD = rf"[{LETTERS}]++(?:['’][{LETTERS}]++)*+"
WORD_WITH_APOSTROPHE = rf"(?<![{LETTERS}])[{LETTERS}]++(?:['’][{LETTERS}]++)++"

_TOKEN = rf"[{LETTERS}\p{{N}}]++"
_URL_OR_NUMBER_WORD = rf"(?<![^{WHITE_SPACE}])[^{WHITE_SPACE}]*?(?:https?://|www\.|\p{{N}})[^{WHITE_SPACE}]*+"


def matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """Extract lowercase runs of letters, marks and numbers. Anything else, including apostrophes, is a delimiter."""
    return matches(lower(text), _TOKEN)


def clean_words(text: Column | str) -> Column:
    """Extract lowercase runs of letters and marks, skipping whitespace-delimited words that contain a URL or number."""
    return matches(
        regexp_replace(lower(text), _URL_OR_NUMBER_WORD, ""), f"[{LETTERS}]++"
    )


def count_sorted_terms(terms: Column) -> Column:
    """Run-length encode a sorted array into one (``term``, ``term_count``) struct per distinct element."""
    boundaries = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i + 1)
    )

    def encode_runs(run_ends: Column) -> Column:
        def build_entry(end: Column, index: Column) -> Column:
            term_count = (end - zeroifnull(get(run_ends, index - 1))).cast("bigint")
            return struct(
                get(terms, end - 1).alias("term"), term_count.alias("term_count")
            )

        return transform(run_ends, build_entry)

    # Bind the run ends to a lambda variable so they are evaluated once rather than once per run.
    return transform(array(array_compact(boundaries)), encode_runs)[0]


def interleave(separators: Column | str, segments: Column | str) -> Column:
    """Reassemble split text by interleaving ``separators`` with ``segments``, starting with a separator."""
    return array_join(
        zip_with(
            separators, segments, lambda sep, segment: concat_ws("", sep, segment)
        ),
        "",
    )


def dictionary_form(text: Column) -> Column:
    """Normalise text for dictionary lookup: lowercase, with straight apostrophes."""
    return replace(lower(text), lit("’"), lit("'"))
