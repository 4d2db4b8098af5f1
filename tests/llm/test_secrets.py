"""Tests for secret detection, randomness statistics and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from holdfast.llm.secrets import (
    ALPHABETS,
    PLACEHOLDER,
    find_secrets,
    randomness_tests,
    redact_secrets,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, evaluate_on_texts

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassNameOrDefault",
    "release-2024-01-01-hotfix2-final",
    "src/main/java/org/example/Utf8Reader",
    "12345678901234567890123",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    parts = [
        *"token API_KEY Passwd ſecret 😀é AKIA Z9QW7RT2 0123456789ab".split(),
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(parts, k=rng.randint(1, 120))) for _ in range(300)],
    ]


def test_pattern_spans_match_reference_regexes(spark, jumbles):
    results = evaluate_on_texts(spark, find_secrets("text"), jumbles)
    pattern_spans = [
        [(span.kind, span.start, span.end) for span in spans if span.kind != "random"]
        for spans in results
    ]
    assert pattern_spans == [*map(plain_spans, jumbles)]
    assert {kind for spans in pattern_spans for kind, _, _ in spans} == set(PATTERNS)


def test_redaction_replaces_exactly_the_detected_spans(spark, jumbles):
    results = evaluate_on_texts(
        spark, struct(find_secrets("text"), redact_secrets("text")), jumbles
    )
    for text, (spans, redacted) in zip(jumbles, results):
        expected, offset = "", 0
        for span in spans:
            expected += (
                text[offset : span.start] + PLACEHOLDER if span.start >= offset else ""
            )
            offset = max(offset, span.end)
        assert redacted == (text and expected + text[offset:])


def test_randomness_statistics_match_reference_formulas(spark):
    token = "3f9a0c77e1b24d58a6fe0031c9"
    (stats,) = evaluate_on_texts(spark, randomness_tests(col("text")), [token])
    values = np.array([int(symbol, 16) for symbol in token])
    n = len(token)
    runs = 1 + np.count_nonzero(np.diff(values >= 8))
    expected = n * np.array([10, 2, 4]) / 16
    observed = np.array(
        [
            len(re.findall(char_class, token))
            for char_class in ("[0-9]", "[ae]", "[bcdf]")
        ]
    )
    assert stats.encoding == "hex"
    assert stats.uniformity == pytest.approx(
        ((np.bincount(values, minlength=16) - n / 16) ** 2 / (n / 16)).sum()
    )
    assert stats.pooled_uniformity == pytest.approx(
        ((observed - expected) ** 2 / expected).sum()
    )
    assert stats.runs == pytest.approx((runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    assert stats.serial == pytest.approx(
        (values[1:] - 7.5) @ (values[:-1] - 7.5) / 21.25 / math.sqrt(n - 1)
    )


@pytest.mark.parametrize(("length", "recall"), [(22, 0.8), (40, 0.97)])
def test_detects_random_keys_across_encodings_with_higher_recall_for_longer_keys(
    spark, length, recall
):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ALPHABETS.values()
        for _ in range(40)
    ]
    results = evaluate_on_texts(
        spark, find_secrets("text"), [f"é, {key}." for key in keys]
    )
    random_spans = [
        [(span.start, span.end) for span in spans if span.kind == "random"]
        for spans in results
    ]
    assert random_spans.count([(3, 3 + length)]) >= recall * len(keys)


def test_non_secrets_are_ignored_and_raise_threshold_for_borderline_key(spark):
    borderline_key = "k3QZvTb8L7nA5x9Jmc2P"
    high_confidence_key = "k3QZvtb8LwnA5xRJmc2PeoHY7sfuDG0iaNXq4ErBzdU6KjhW"
    benign_text = " ".join(NON_SECRETS * 5)
    results = evaluate_on_texts(
        spark,
        find_secrets("text"),
        [
            *NON_SECRETS,
            borderline_key,
            f"{benign_text} {borderline_key}",
            f"{benign_text} {high_confidence_key}",
        ],
    )
    assert [*map(len, results)] == [0] * len(NON_SECRETS) + [1, 0, 1]


def test_redacts_keys_in_paths_and_preserves_surrounding_text(spark):
    first_key = "k3QZvtb8LwnA5xRJmc2PeoHY7sfuDG0i"
    second_key = "aNXq4ErBzdU6KjhWp9TfLm1oVc8GyS3e"
    templates = [
        "é https://hooks.example/team-chat/incoming_hooks/{}?retry=1",
        "😀 backups/nightly-copy/{}/restore_with/{}",
        "settings_for_the_staging_area_of_the_measurement_service_{}",
    ]
    redacted = evaluate_on_texts(
        spark,
        redact_secrets("text"),
        [template.format(first_key, second_key) for template in templates],
    )
    assert redacted == [
        template.format(PLACEHOLDER, PLACEHOLDER) for template in templates
    ]


def test_long_encoded_blob_is_reported_as_single_span(spark):
    blob = "".join(random.Random(3).choices(ALPHABETS["base64"], k=200_000))
    (spans,) = evaluate_on_texts(spark, find_secrets("text"), [f"é {blob}"])
    assert [(span.kind, span.start, span.end) for span in spans] == [
        ("random", 2, 2 + len(blob))
    ]


def test_long_text_with_thousands_of_secrets_is_fully_redacted(spark):
    lines = "".join(f"\né token={number:09d}" for number in range(20_000))
    (redacted,) = evaluate_on_texts(spark, redact_secrets("text"), [LONG_TEXT + lines])
    assert redacted == LONG_TEXT + f"\né token={PLACEHOLDER}" * 20_000
