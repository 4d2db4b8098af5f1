"""Tests for the log-bilinear model: token counts, normalisation, gradients and improvement over a unigram baseline."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import log_bilinear
from holdfast.llm.language_model import LanguageModel, LanguageModelSettings
from holdfast.llm.log_bilinear import Network, NetworkShape
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_text_df
from tests.support import assert_same_rows

SHAPE = NetworkShape(symbols=7, context=3, width=4)
SMALL_SETTINGS = LanguageModelSettings(
    own_symbols=12, classes=8, head_tokens=25, stages=2, shard_tokens=4000
)


def random_network() -> Network:
    return Network(
        SHAPE,
        np.random.default_rng(1).normal(0, 0.5, sum(map(math.prod, SHAPE.matrices))),
    )


def generate_counting_text(rng: random.Random) -> str:
    """Generate text that cycles through ten tokens, replacing about 10% of them with rare tokens."""
    start = rng.randrange(10)
    return " ".join(
        f"N{(start + i) % 10}" if rng.random() < 0.9 else f"r{rng.randrange(900)}"
        for i in range(60)
    )


def reference_tokenize(text: str | None) -> list[str | None]:
    return [
        *re.findall(
            "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        None,
    ]


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(2)
    return [
        *[generate_counting_text(rng) for _ in range(300)],
        *EDGE_CASE_TEXTS,
        "END end " + "long" * 30,
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return LanguageModel.fit(make_text_df(spark, training_texts), SMALL_SETTINGS)


@pytest.mark.parametrize("remembered", [5, 10_000])
def test_probabilities_sum_to_one_in_every_context(monkeypatch, remembered):
    monkeypatch.setattr(log_bilinear, "_REMEMBERED_CONTEXTS", remembered)
    network = random_network()
    contexts = np.random.default_rng(3).integers(0, 8, (400, 3))
    total = sum(
        np.exp(network.log_probabilities(contexts, np.full(400, symbol)))
        for symbol in range(7)
    )
    np.testing.assert_allclose(total, 1, rtol=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    contexts = SHAPE.contexts(np.array([1, 2, 3, 4, 5]), np.array([0, 0, 0, 1, 1]))
    assert contexts.tolist() == [[7, 7, 7], [1, 7, 7], [2, 1, 7], [7, 7, 7], [4, 7, 7]]


def test_contrastive_gradient_matches_numerical_gradient():
    rng = np.random.default_rng(4)
    network = random_network()
    contexts = rng.integers(0, 8, (6, 3))
    targets = rng.integers(0, 7, (2, 3))
    noise = rng.integers(0, 7, (2, 5))
    log_noise = np.log(5 * rng.dirichlet(np.ones(7)))

    def loss(parameters: np.ndarray) -> float:
        perturbed = Network(SHAPE, parameters)
        predicted = perturbed.inputs[contexts].reshape(6, -1) @ perturbed.positions
        logits = (
            predicted @ perturbed.outputs[:, :-1].T
            + perturbed.outputs[:, -1]
            - log_noise
        )
        target_logits = logits[np.arange(6), targets.ravel()]
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_grad = [
        (loss(network.parameters + step) - loss(network.parameters - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.contrastive_gradient(contexts, targets, noise, log_noise),
        numerical_grad,
        atol=1e-6,
    )


def test_counts_are_exact_for_broadcast_joined_and_unknown_tokens(
    spark, model, training_texts
):
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.vocabulary.head) <= SMALL_SETTINGS.head_tokens

    texts = [*training_texts[-30:], "r1 unheard r1 " * 5000, LONG_TEXT]
    for row in model.score(make_text_df(spark, texts)).collect():
        tokens = reference_tokenize(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )


def test_smoothed_token_counts_sum_to_symbol_mass(model):
    token_counts = model.counts.toArrow()
    symbols, _ = model.vocabulary.look_up(token_counts["token"].combine_chunks())
    smoothed_totals = np.bincount(
        symbols, token_counts["count"].to_numpy() + 1, len(model.vocabulary.masses)
    )
    unknown_mass = np.arange(len(smoothed_totals)) >= model.vocabulary.own
    assert list(smoothed_totals + unknown_mass) == list(model.vocabulary.masses)


def test_unseen_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(5)
    text = generate_counting_text(rng)
    docs = make_text_df(spark, [text, " ".join(rng.sample(text.split(), 60))])
    ordered, shuffled = sorted(model.score(docs).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score + 20 > shuffled.score + 20


def test_save_and_load_preserve_scores(spark, model, training_texts, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = LanguageModel.load(str(tmp_path / "model"))
    docs = make_text_df(spark, training_texts[-20:])
    assert_same_rows(
        loaded.score(docs).toArrow(), model.score(docs).toArrow(), tolerance=1e-4
    )
