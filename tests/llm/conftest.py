"""Fixtures for directories of edge-case, duplicated and empty corpus tables."""

import math
import random

import pytest

from tests.llm.corpus import (
    TRAINING_LANGUAGES,
    EDGE_CASE_TEXTS,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_rows():
    rng = random.Random(1)
    question = generate_text(rng, 25)
    # The password and access key are fake.
    special_texts = [
        f"😀 {question.upper()} MIT\nLicense, cc-by",
        "password: 'hunter22' AKIA" + "Q7" * 8,
        "short item!",
    ]
    texts = [(generate_text(rng, 60, lang), lang) for lang in TRAINING_LANGUAGES * 15]
    texts += [
        (text, rng.choice(["ka", None]))
        for text in [*EDGE_CASE_TEXTS, *special_texts, generate_text(rng, 30_000)]
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(30)]
    vectors += [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan] * 4,
        [math.inf] * 4,
        [0.0] * 4,
        *[[0.5] * 4] * 12,
    ]
    return {
        "documents": [
            (
                i * 7 - 20,
                text,
                lang,
                rng.choice(["a", "B", "é", "", None]),
                text and len(text) or None,
            )
            for i, (text, lang) in enumerate(texts)
        ],
        "benchmark": [
            (10, question),
            (9, question),
            (9, question),
            (3, "Short, item"),
            (4, None),
            (5, "--"),
        ],
        "labels": [
            (i * 7 - 20, None, rng.choice([0, 0, 1, None, 9])) for i in range(70)
        ],
        "embeddings": [(i * 50 - 100, vector) for i, vector in enumerate(vectors)],
    }


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory, awkward_rows):
    return write_corpus(tmp_path_factory.mktemp("awkward_corpus"), **awkward_rows)


@pytest.fixture(scope="session")
def repeated_corpus(tmp_path_factory, awkward_rows):
    """Write a corpus with every row duplicated, plus some rows with null IDs."""
    tables = {
        name: [*rows, *rows, *[(None, *row[1:]) for row in rows[:3]]]
        for name, rows in awkward_rows.items()
    }
    return write_corpus(tmp_path_factory.mktemp("repeated_corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
