"""Tests for model training, tuning and explainability on a small dataset labelled by a known rule."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.classifiers import TREES_PER_BATCH, BoostedTrees, Forest, Logistic
from holdfast.ml.training import TrainedModel, TrainingSet
from holdfast.operators.metrics import compute_cumulative_gains
from holdfast.problem import Problem
from tests.support import column

PROBLEM = Problem(
    "id", "left", categories=("plan",), measures=("idle", "noise", "flat")
)
SCHEMA = "id bigint, left int, plan string, idle double, noise double, flat int"


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = random.Random(5), []
    for key in range(600):
        idle = rng.uniform(0, 100)
        has_churned = (idle > 70) != (rng.random() < 0.05)
        records.append(
            (
                key,
                int(has_churned),
                rng.choice(["a", "b", None]),
                idle,
                rng.choice([None, 1.5, 2.5]),
                30,
            )
        )
    return create_local_dataframe(spark, records, SCHEMA)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows, PROBLEM)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(Forest(trees=60, max_depth=5))


def probabilities(model, rows) -> list[float]:
    return column(model.score(rows, ["id"], "p"), "p")


def test_forest_has_requested_tree_count_and_distinct_batches(model):
    trees = [tree.toDebugString.partition("\n")[2] for tree in model.classifier.trees]
    assert len(trees) == model.classifier.getNumTrees == 60
    assert all(first != second for first, second in zip(trees, trees[TREES_PER_BATCH:]))


def test_training_is_independent_of_row_order_and_partitioning(rows, model):
    retrained = TrainingSet(rows.orderBy(desc("id")).repartition(7), PROBLEM).fit(
        Forest(trees=60, max_depth=5)
    )
    assert probabilities(retrained, rows) == probabilities(model, rows)


@pytest.mark.slow
def test_tree_without_depth_limit_is_fully_grown(spark):
    feature_cols = [
        xxhash64("id", lit(name)).cast("double").alias(name) for name in "abcdefghi"
    ]
    noise_df = spark.range(40_000).select(
        "id", pmod(F.hash("id"), lit(2)).alias("left"), *feature_cols
    )
    forest = (
        TrainingSet(noise_df, Problem.of(noise_df, "id", "left"))
        .fit(Forest(trees=1))
        .classifier
    )
    assert (forest.totalNumNodes + 1) // 2 > 4096
    assert forest.getMinWeightFractionPerNode() == 0


def test_forest_trains_on_deterministic_sample_capped_at_max_rows(rows, training):
    forest = Forest(trees=3, max_rows=100)
    sampled = column(forest.sample(training.examples), "key", "key")
    assert len(sampled) == 100 and sampled == column(
        forest.sample(training.examples.repartition(5)), "key", "key"
    )
    assert Forest(max_rows=600).sample(training.examples) is training.examples
    assert len(probabilities(training.fit(forest), rows)) == training.size == 600


def test_tasks_argument_sets_partition_count(rows):
    examples = TrainingSet(rows, PROBLEM, tasks=5).examples
    assert examples.select(spark_partition_id()).distinct().count() == 5


def test_scoring_imputes_mean_and_treats_unseen_categories_as_null(spark, rows, model):
    (mean,) = rows.agg(avg("idle")).first()
    cases = [(None, mean), (None, None), (None, float("nan")), ("new", float("-inf"))]
    cases_df = create_local_dataframe(
        spark, [(key, None, *case, 1.5, 30) for key, case in enumerate(cases)], SCHEMA
    )
    assert len(set(probabilities(model, cases_df))) == 1


def test_scoring_rejects_missing_or_mistyped_features(rows, model):
    invalid_df = rows.drop("noise").withColumns({"idle": lit("long"), "plan": lit(1)})
    with pytest.raises(
        ValueError,
        match="plan is int, not string; idle is string, not double; noise is missing",
    ):
        model.score(invalid_df, ["id"], "p")


@pytest.mark.parametrize("label", [0, 1])
def test_training_handles_single_class_data(rows, label):
    training = TrainingSet(rows.where(col("left") == label), PROBLEM)
    for classifier in (Forest(trees=2), Logistic(), BoostedTrees(rounds=1)):
        assert set(
            column(training.fit(classifier).score(rows, ["id"], "p"), "prediction")
        ) == {label}


def test_model_handles_high_cardinality_and_numeric_overflow(rows, tmp_path):
    extreme_values = when(col("id") % 2 == 0, 1.7e308).otherwise(-1e300)
    edge_case_df = rows.withColumns(
        {"plan": col("id").cast("string"), "noise": extreme_values}
    )
    TrainingSet(edge_case_df, PROBLEM).fit(Logistic()).save(str(tmp_path / "model"))
    scores = (
        TrainedModel.load(str(tmp_path / "model"))
        .score(edge_case_df, ["left"], "p")
        .toPandas()
    )
    assert len(scores) == 600
    assert (scores.prediction == scores.left).mean() > 0.85


@pytest.mark.parametrize("name", ["fold", "Subset", "prediction"])
def test_problem_rejects_reserved_feature_names(name):
    with pytest.raises(ValueError, match=f"overwrite.*{name}"):
        Problem("id", "left", categories=(), measures=("idle", name))


def test_training_rejects_empty_input(rows):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet(rows.limit(0), PROBLEM)


def test_gains_accumulate_in_descending_score_order(spark):
    scored_df = create_local_dataframe(
        spark,
        zip([0.9, 0.8, 0.7, 0.7, 0.2, 0.1], [1, 1, 0, 1, 0, 0]),
        "score double, label int",
    )
    gains = (
        compute_cumulative_gains(scored_df, "score", "label", tiles=3)
        .orderBy("tile")
        .toPandas()
    )
    expected = [
        [1, 0.8, 2, 2, 1 / 3, 2 / 3, 2],
        [2, 0.7, 2, 1, 2 / 3, 1, 1.5],
        [3, 0.1, 2, 0, 1, 1, 1],
    ]
    np.testing.assert_allclose(gains, expected)
