"""Check the regular expressions against character-by-character reference parsers on random synthetic text."""

import itertools
import random
import unicodedata

import pytest
from pyspark.sql.functions import col

from holdfast.functions.csv import split_fields
from holdfast.functions.tables import create_local_dataframe
from holdfast.functions.text import clean_words, tokens
from holdfast.operators.text import with_expanded_contractions
from tests.support import column

FRAGMENTS = [
    *"aÉ'’ \t\n\xa0 ́_.7½𝐚😠İΣ",
    "can't",
    "CAN’T",
    "gonna",
    "www.",
    "HTTP://",
    "https:/",
]


def generate_random_texts(fragments) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]


def make_text_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, text string")


def has_unicode_category(character: str, categories: str) -> bool:
    return unicodedata.category(character)[0] in categories


def runs(text: str, categories: str) -> list[str]:
    return [
        "".join(run)
        for is_match, run in itertools.groupby(
            text, lambda c: has_unicode_category(c, categories)
        )
        if is_match
    ]


def reference_parse_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "literal"
    return None if state == "quoted" else fields


def reference_expand_contractions(text: str, expansions: dict[str, str]) -> str:
    is_letter = [
        False,
        *(has_unicode_category(character, "LM") for character in text),
        False,
    ]
    in_word = [
        is_letter[i + 1] or (c in "'’" and is_letter[i] and is_letter[i + 2])
        for i, c in enumerate(text)
    ]
    segments = [
        "".join(c for c, _ in run)
        for _, run in itertools.groupby(zip(text, in_word), lambda pair: pair[1])
    ]
    return "".join(
        expansions.get(segment.lower().replace("’", "'"), segment)
        for segment in segments
    )


def test_split_fields_matches_reference_parser(spark):
    lines = generate_random_texts([*'""",,a \\\r😠'])
    actual = column(
        make_text_df(spark, lines).withColumn("fields", split_fields(col("text"))),
        "fields",
    )
    assert actual == [reference_parse_fields(line) for line in lines]


def test_tokens_are_runs_of_unicode_letters_marks_and_numbers(spark):
    texts = generate_random_texts(FRAGMENTS)
    actual = column(
        make_text_df(spark, texts).withColumn("tokens", tokens("text")), "tokens"
    )
    assert actual == [runs(text.lower(), "LMN") for text in texts]


def test_clean_words_drops_words_containing_urls_or_numbers(spark):
    def is_valid_word(word: str) -> bool:
        return not runs(word, "N") and not any(
            prefix in word for prefix in ("http://", "https://", "www.")
        )

    texts = generate_random_texts(FRAGMENTS)
    actual = column(
        make_text_df(spark, texts).withColumn("words", clean_words("text")), "words"
    )
    assert actual == [
        runs(" ".join(filter(is_valid_word, text.lower().split())), "LM")
        for text in texts
    ]


@pytest.mark.parametrize(
    "expansions", [{}, {"can't": "cannot"}, {"can't": "gonna", "gonna": "going to"}]
)
def test_only_whole_words_are_expanded(spark, expansions):
    texts = generate_random_texts(FRAGMENTS)
    contractions_df = create_local_dataframe(
        spark, expansions.items(), "contraction string, expansion string"
    )
    actual = column(
        with_expanded_contractions(
            make_text_df(spark, texts), "id", "text", contractions_df
        ),
        "expanded",
    )
    assert actual == [reference_expand_contractions(text, expansions) for text in texts]
