"""Tests for language identification using synthetic languages."""

import random

import pytest

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm.language_id import LanguageIdentifier
from tests.llm.corpus import TRAINING_LANGUAGES, evaluate_on_texts, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, 120, lang), lang) for lang in TRAINING_LANGUAGES * 60]
    rows += [rows[0]] * 90 + [
        (None, "ka"),
        ("123", "digits"),
        (generate_text(rng, 500, "xq"), None),
    ]
    return create_local_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id int, text string, lang string",
    )


@pytest.fixture(scope="module")
def identifier(docs):
    return LanguageIdentifier.fit(docs)


def test_short_long_and_uppercase_texts_are_identified(spark, identifier):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, n_words, lang), lang)
        for lang in TRAINING_LANGUAGES
        for n_words in (4, 20, 300, 50_000)
    ]
    cases += [(text.upper().replace(" ", "!! "), lang) for text, lang in cases]
    predictions = evaluate_on_texts(
        spark, identifier.predict("text"), [text for text, _ in cases]
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_unknown_and_evenly_mixed_languages_are_rejected(spark, identifier):
    rng = random.Random(3)
    ka_words = generate_text(rng, 200, "ka").split()
    br_words = generate_text(rng, 200, "br").split()
    mixed_texts = [
        " ".join(ka_words[:split_at] + br_words[split_at:])
        for split_at in range(0, 201, 5)
    ]
    unknown_pred, *predictions = evaluate_on_texts(
        spark, identifier.predict("text"), [generate_text(rng, 200, "xq"), *mixed_texts]
    )
    assert unknown_pred.rejected
    assert (predictions[0].lang, predictions[-1].lang) == ("br", "ka")
    assert any(pred.rejected for pred in predictions[10:-10])
    assert not any(pred.rejected for pred in predictions[:5] + predictions[-5:])


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = evaluate_on_texts(
        spark, identifier.predict("text"), [None, "", " 12 + 3 €😀", "口"]
    )
    assert [tuple(pred) for pred in predictions] == [("und", 0, 0, True)] * 3 + [
        ("ka", 0, 0, True)
    ]


def test_dictionaries_are_size_limited_and_independent_of_partitioning(docs):
    small_model = LanguageIdentifier.fit(docs, sample_docs=5, dictionary_bytes=2000)
    assert {
        lang: len(content) for lang, content in small_model.dictionaries.items()
    } == dict.fromkeys(TRAINING_LANGUAGES, 2000)
    assert (
        LanguageIdentifier.fit(
            docs.repartition(7), sample_docs=5, dictionary_bytes=2000
        )
        == small_model
    )


def test_model_without_languages_rejects_only_texts_without_letters(spark, docs):
    predictions = evaluate_on_texts(
        spark,
        LanguageIdentifier.fit(docs.filter("lang IS NULL")).predict("text"),
        ["some words", "42"],
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_save_and_load_preserve_dictionaries_and_order(identifier, tmp_path):
    identifier.save(str(tmp_path / "model"))
    loaded = LanguageIdentifier.load(str(tmp_path / "model"))
    assert list(loaded.dictionaries.items()) == list(identifier.dictionaries.items())


def test_single_language_model_accepts_its_language_and_rejects_others(spark, docs):
    rng = random.Random(4)
    texts = [
        *[generate_text(rng, n_words, "br") for n_words in (5, 30, 60, 400)],
        generate_text(rng, 60, "xq"),
    ]
    predictions = evaluate_on_texts(
        spark, LanguageIdentifier.fit(docs.filter("lang = 'br'")).predict("text"), texts
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        ("br", False)
    ] * 4 + [("br", True)]
