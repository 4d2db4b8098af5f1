"""Normalize messages to plain, consistent English so that equivalent statements produce the same tokens."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
    zeroifnull,
)

from holdfast.functions.literals import map_literal
from holdfast.functions.text import LETTERS, WHITE_SPACE, interleave, matches

# Typographic quotes and dashes, mapped to their ASCII equivalents.
PUNCTUATION_REPLACEMENTS = {"‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "-"}

CURRENCY_NAMES = {"$": "dollars", "€": "euros", "£": "pounds"}

# Irregular contractions, chat spellings and wordy or formal phrases, mapped to their normalized form. A replacement
# must be valid in every context: "purchase" is excluded because it means "buy" as a verb but not as a noun.
PHRASE_REPLACEMENTS = {
    "can't": "cannot",
    "won't": "will not",
    "shan't": "shall not",
    "let's": "let us",
    "cant": "cannot",
    "couldnt": "could not",
    "didnt": "did not",
    "doesnt": "does not",
    "dont": "do not",
    "havent": "have not",
    "isnt": "is not",
    "wasnt": "was not",
    "ive": "i have",
    "theyre": "they are",
    "youre": "you are",
    "pls": "please",
    "thx": "thanks",
    "asap": "quickly",
    "as soon as possible": "quickly",
    "right away": "immediately",
    "in order to": "to",
    "prior to": "before",
    "with regard to": "about",
    "assistance": "help",
    "terminate": "close",
    "e-mail": "email",
    "costly": "expensive",
    "a costly": "an expensive",
    "pricey": "expensive",
    "a pricey": "an expensive",
    "courteous": "polite",
    "impolite": "rude",
    "an impolite": "a rude",
    "speedy": "quick",
    "tired of": "unhappy with",
    "fed up with": "unhappy with",
}

_START = rf"(?<![{LETTERS}\p{{N}}])"
_END = rf"(?![{LETTERS}\p{{N}}])"
_SUFFIX_EXPANSIONS = {
    "n't": " not",
    "'ve": " have",
    "'ll": " will",
    "'re": " are",
    "'m": " am",
    "'d": " would",
    "'s": " is",
}
# After any other word, 's is more likely a possessive. "Ain't" is left unchanged unless its subject disambiguates it.
_CONTRACTION_SUFFIX_PATTERN = rf"(?<=[{LETTERS}])(?:n't(?<!\bain't)|'(?:ve|ll|re|m|d))|'s(?<=\b(?:it|he|she|that|there|here|what|who)'s)"

# Past participles that differ from their verb's base form, and words allowed between an auxiliary and its participle.
_IRREGULAR_PARTICIPLES = (
    "been|begun|bought|broken|brought|caught|chosen|done|felt|forgotten|found|frozen|given|gone|got|gotten|had|heard|"
    "held|kept|known|left|lent|lost|made|meant|met|paid|said|seen|sent|shown|sold|spent|spoken|stolen|taken|thought|"
    "told|understood|withdrawn|won|written"
)
_PARTICIPLE_PATTERN = f"(?:{_IRREGULAR_PARTICIPLES}|agreed|used|[a-z]{{2,}}[a-df-z]ed)"
_ADVERBS_PATTERN = (
    "(?:(?:not|never|ever|already|always|also|just|now|still|all|[a-z]+ly) ){0,3}"
)
# "It's closed" may be passive. "It's been" and "it's closed my account" cannot be.
_PERFECT_TENSE_PATTERN = (
    "(?:been|got|gotten|had|become|come|happened|arrived|"
    f"{_PARTICIPLE_PATTERN} (?:me|us|you|him|her|them|my|our|your|their|an?|the|[0-9]+|hours|days|weeks|months|ages))"
)
_SINGULAR_SUBJECT_PATTERN = "(it|he|she|that|this|there|here|what|who)"
_NEGATED_AUXILIARY_PATTERN = (
    "(do|does|did|is|are|was|were|have|has|had|could|would|should)n't"
)
# Contractions whose expansion depends on the surrounding words. Each rule removes one apostrophe.
_CONTEXTUAL_EXPANSIONS = {
    rf"\b{_SINGULAR_SUBJECT_PATTERN}'s(?= {_ADVERBS_PATTERN}{_PERFECT_TENSE_PATTERN}{_END})": "$1 has",
    rf"'d(?<=[{LETTERS}]'d)(?= {_ADVERBS_PATTERN}(?:better|{_PARTICIPLE_PATTERN}){_END})": " had",
    rf"\b(i|you|we|they) ain't(?= {_ADVERBS_PATTERN}(?:{_IRREGULAR_PARTICIPLES}){_END})": "$1 have not",
    rf"\b{_SINGULAR_SUBJECT_PATTERN} ain't(?= {_ADVERBS_PATTERN}{_PERFECT_TENSE_PATTERN}{_END})": "$1 has not",
    rf"\bi ain't{_END}": "i am not",
    rf"\b(you|we|they|these|those) ain't{_END}": "$1 are not",
    rf"\b{_SINGULAR_SUBJECT_PATTERN} ain't{_END}": "$1 is not",
    rf"(^|[.,;:!?] |\b(?:why|so|but|and|or) ){_NEGATED_AUXILIARY_PATTERN} (i|you|he|she|it|we|they|there)(?![{LETTERS}'])": "$1$2 $3 not",
}
_AMOUNT_PATTERN = r"([0-9]++(?:\.[0-9]++)?+)"
_NOTATION_REPLACEMENTS = {
    rf"(?:https?://|www\.)[^{WHITE_SPACE}]*[^{WHITE_SPACE}.,;:!?)'\"]": "link",
    r",(?<=[0-9],)(?=[0-9]{3}(?![0-9]))": "",
    **{
        re.escape(symbol) + _AMOUNT_PATTERN: f"$1 {name}"
        for symbol, name in CURRENCY_NAMES.items()
    },
    r"&(?:amp;)?": " and ",
    r"([!?])[!?]++": "$1",
    f"{WHITE_SPACE}++": " ",
    r"\b(that|there|what)s\b": "$1's",
}


def normalize_wording(
    df: DataFrame,
    key: str,
    text_col: str,
    phrase_map: Mapping[str, str] = PHRASE_REPLACEMENTS,
) -> DataFrame:
    """Return the normalized text (``rephrased``) and the number of phrases and contractions replaced (``reworded_count``).

    Lowercase the text, normalize quotes, whitespace and currency amounts, and replace URLs with the word "link".
    Expand contractions and replace whole phrases using ``phrase_map``. The longest match takes precedence, and
    replacements are not matched again.
    """
    normalized = translate(
        lower(text_col),
        "".join(PUNCTUATION_REPLACEMENTS),
        "".join(PUNCTUATION_REPLACEMENTS.values()),
    )
    for pattern, replacement in _NOTATION_REPLACEMENTS.items():
        normalized = regexp_replace(normalized, pattern, replacement)

    phrase_pattern = (
        "|".join(map(re.escape, sorted(phrase_map, key=len, reverse=True))) or "(?!)"
    )
    pattern = f"(?:{_START}(?:{phrase_pattern})|{_CONTRACTION_SUFFIX_PATTERN}){_END}"
    replacements = map_literal({**_SUFFIX_EXPANSIONS, **phrase_map}, "string", "string")
    expanded_df = df.select(key, trim(normalized).alias("plain")).withColumn(
        "full", _expand_ambiguous_contractions(col("plain"))
    )
    matches_df = expanded_df.select(
        key,
        (_count_apostrophes("plain") - _count_apostrophes("full")).alias("resolved"),
        split("full", pattern).alias("between"),
        matches(col("full"), pattern).alias("found"),
    )
    rephrased = interleave(
        "between", transform("found", lambda phrase: replacements[phrase])
    )
    replacement_count = zeroifnull(col("resolved") + array_size("found"))
    return matches_df.select(
        key, rephrased.alias("rephrased"), replacement_count.alias("reworded_count")
    )


def _expand_ambiguous_contractions(text: Column) -> Column:
    expanded = text
    for pattern, replacement in _CONTEXTUAL_EXPANSIONS.items():
        expanded = regexp_replace(expanded, pattern, replacement)
    return when(text.contains("'"), expanded).otherwise(text)


def _count_apostrophes(text_col: str) -> Column:
    return octet_length(text_col) - octet_length(replace(text_col, lit("'")))
