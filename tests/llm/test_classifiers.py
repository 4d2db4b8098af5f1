"""Tests for the factorization machine and the toxicity and quality models. Insults and group names are fictional."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm import toxicity
from holdfast.llm.factorization import FactorizationMachine, SparseRows
from holdfast.llm.quality import (
    LABELLING_FUNCTIONS,
    LabelModel,
    QualityClassifier,
    text_signals,
)
from holdfast.llm.training import (
    FAN_IN,
    run_parameter_averaging_pass,
    bounded_sample,
    deal,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_text,
    make_text_df,
)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(5, 4)) * (rng.random((5, 4)) < 0.7)
    labels = rng.random(5)
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], 5)
    parameters = rng.normal(size=13)

    def predict_proba(values: np.ndarray) -> np.ndarray:
        weights = values[1:].reshape(4, 3)
        interactions = np.einsum(
            "ni,ij,nj->n", dense, np.triu(weights[:, 1:] @ weights[:, 1:].T, 1), dense
        )
        return 1 / (1 + np.exp(-values[0] - dense @ weights[:, 0] - interactions))

    def loss(values: np.ndarray) -> float:
        return -labels @ np.log(predict_proba(values)) - (1 - labels) @ np.log(
            1 - predict_proba(values)
        )

    model = FactorizationMachine(parameters, rank=2)
    np.testing.assert_allclose(model.probabilities(features), predict_proba(parameters))
    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(13)
    ]
    np.testing.assert_allclose(
        model.gradient(features, labels), numerical_grad, atol=1e-6
    )


def test_tree_parameter_averaging_weights_examples_equally(spark):
    def add_key_mean(parameters, batches) -> int:
        keys = [key for batch in batches for key in batch["key"].to_pylist()]
        parameters += sum(keys) / max(len(keys), 1)
        return len(keys)

    sharded_df = deal(
        spark.range(100).select((col("id") * col("id")).alias("key")), FAN_IN + 3
    )
    assert run_parameter_averaging_pass(
        sharded_df, FAN_IN + 3, np.ones(2), add_key_mean
    ) == pytest.approx([1 + 3283.5] * 2)


@pytest.mark.parametrize("count", [0, 30, 5000])
def test_bounded_sample_keeps_smallest_hashes_up_to_max_rows(spark, count):
    df = spark.range(count).withColumn("key", xxhash64("id"))
    assert bounded_sample(df, count, max_rows=100).orderBy(
        "key"
    ).collect() == df.orderBy("key").take(100)


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    rng = random.Random(1)
    cases = [(rng.randint(0, 1), rng.randint(0, 1)) for _ in range(1000)]
    texts = [
        f"{['blarg', 'snork'][word]} {generate_text(rng, 4)} {['zibs', 'quons'][group]}"
        for word, group in cases
    ]
    toxic = [int(word == group) for word, group in cases]
    labels = create_local_dataframe(
        spark, enumerate(toxic[:800]), "doc_id bigint, toxic int"
    )

    def held_out_accuracy(rank: int) -> float:
        settings = replace(toxicity.SETTINGS, rank=rank)
        model = toxicity.ToxicityModel.fit(
            make_text_df(spark, texts), labels, settings=settings
        )
        scores = np.array(evaluate_on_texts(spark, model.score("text"), texts[800:]))
        return np.mean((scores >= toxicity.THRESHOLD) == toxic[800:])

    assert held_out_accuracy(toxicity.SETTINGS.rank) > 0.95
    assert held_out_accuracy(0) < 0.65


def test_detects_toxicity_at_end_of_long_text_despite_duplicate_training_rows(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 40) + " Blarghead, snorkface!" * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    texts += ["a blarghead"] * 300
    labels = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id < 400 and doc_id % 5 == 0)) for doc_id in range(700)],
        "doc_id int, toxic int",
    )
    toxicity.ToxicityModel.fit(make_text_df(spark, texts), labels, max_rows=600).save(
        str(tmp_path / "model")
    )
    model = toxicity.ToxicityModel.load(str(tmp_path / "model"))
    *clean_scores, toxic_score = evaluate_on_texts(
        spark,
        model.score("text"),
        [*EDGE_CASE_TEXTS, LONG_TEXT, f"{LONG_TEXT} SNORKFACE,blarghead"],
    )
    assert max(clean_scores) < 0.3 and toxic_score > toxicity.THRESHOLD


def test_expectation_maximisation_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array(
        [[0.9, 0.95], [0.5, 0.99], [0.8, 0.7], [0.5, 0.5], [0.7, 0.9]]
    )
    true_labels = (rng.random(60_000) < 0.75).astype(int)
    is_correct = rng.random((len(true_labels), 5)) < accuracies[:, true_labels].T
    votes = (
        np.where(is_correct, 1, -1)
        * (2 * true_labels[:, None] - 1)
        * (rng.random(is_correct.shape) < 0.8)
    )
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), LABELLING_FUNCTIONS[:5]
    )
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_text_signals_match_hand_computed_values(spark):
    null_signals, signals = evaluate_on_texts(
        spark, text_signals("text"), [None, "Go go go go go NOW!! 42 ### end."]
    )
    assert set(null_signals) == {0}
    counts = {
        "plain_tokens": 6,
        "symbol_tokens": 2,
        "capital_tokens": 1,
        "sentence_ends": 1,
        "top_token": 4,
    }
    counts |= {"echoes": 3, "repeated_phrases": 1, "token_length": 24}
    other_signals = {"tokens": 9, "letter_share": 16 / 24, "richness": 6 / 3}
    assert signals.asDict() == pytest.approx(
        {name: count / 9 for name, count in counts.items()} | other_signals
    )


def test_saved_quality_classifier_separates_unseen_clean_and_corrupted_text(
    spark, tmp_path
):
    rng = random.Random(4)
    # Corrupt clean text to produce low-quality examples.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(word for word in text.split()[:3] for _ in range(30)),
    ]

    def make_corpus(n_clean: int, n_per_corruption: int) -> list[str]:
        return [generate_text(rng, 90) for _ in range(n_clean)] + [
            corrupt(generate_text(rng, 90))
            for corrupt in corruptions * n_per_corruption
        ]

    QualityClassifier.fit(
        make_text_df(spark, [*make_corpus(500, 30), *EDGE_CASE_TEXTS]), max_rows=400
    ).save(str(tmp_path / "m"))
    model = QualityClassifier.load(str(tmp_path / "m"))
    assert model.label_model.labellers == LABELLING_FUNCTIONS
    assert model.label_model.good_share == pytest.approx(500 / 590, abs=0.02)
    scores = evaluate_on_texts(
        spark,
        model.score("text"),
        [generate_text(rng, 20_000), *make_corpus(19, 4), None, " "],
    )
    assert min(scores[:20]) > 0.5 > max(scores[20:])
    assert scores[-2:] == [0, 0]
