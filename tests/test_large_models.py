"""Tests for tree ensembles whose model or training data is too large for object-based training in one process."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from holdfast.ml import classifiers, flat_trees, forest_growth
from holdfast.ml.classifiers import BoostedTrees, Forest
from holdfast.ml.flat_trees import TreeParams, Sapling, bootstrap
from holdfast.ml.forest_growth import get_binned_examples
from holdfast.ml.training import TrainingSet
from holdfast.problem import Problem
from holdfast.storage.scratch import materialize

PROBLEM = Problem("id", "left", categories=(), measures=("a", "b", "c", "d"))


@pytest.fixture(scope="module")
def rows(spark):
    feature_cols = [
        pmod(xxhash64("id", lit(name)), lit(20)).alias(name)
        for name in PROBLEM.measures
    ]
    has_churned = (col("a") + col("b") > 24) != (pmod(F.hash("id"), lit(10)) == 0)
    df = spark.range(0, 13_000, 1, 2).select("id", *feature_cols)
    return materialize(df.withColumn("left", has_churned.cast("int")))


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows, PROBLEM)


@pytest.fixture(autouse=True)
def no_forest_of_objects(monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "_fit", refuse)


@pytest.fixture
def many_rows(monkeypatch):
    """Lower the per-group row limit so that the training data exceeds it."""
    for module in (classifiers, forest_growth):
        monkeypatch.setattr(module, "MAX_EXAMPLES_PER_GROUP", 1000)


def refuse(*_) -> None:
    raise AssertionError("these trees must be grown inside tasks")


def probabilities(model, examples) -> np.ndarray:
    scored_df = model.transform(examples).select(
        "key", vector_to_array(col("probability")).alias("shares")
    )
    return np.array(scored_df.toArrow().sort_by("key")["shares"].to_pylist())


def test_packed_forest_matches_equivalent_mllib_model(training):
    packed = Forest(trees=2).fit(training.examples)
    mllib_model = packed.to_mllib()
    np.testing.assert_allclose(
        probabilities(packed, training.examples),
        probabilities(mllib_model, training.examples),
    )
    np.testing.assert_allclose(
        packed.featureImportances.toArray(), mllib_model.featureImportances.toArray()
    )


def test_distributed_level_wise_training_matches_single_group_training(
    training, request
):
    binned = forest_growth.BinnedExamples(
        training.examples, training.size, max_bins=32, seed=42
    )
    (expected,) = binned.forests([range(42, 47)], depth=4)
    request.getfixturevalue("many_rows")
    level_wise = Forest(trees=5, max_depth=4).fit(training.examples.repartition(3))
    assert (level_wise.getNumTrees, level_wise.totalNumNodes) == (
        5,
        expected.totalNumNodes,
    )
    np.testing.assert_allclose(
        probabilities(level_wise, training.examples),
        probabilities(expected, training.examples),
    )


def test_blockwise_boosting_matches_mllib_and_caches_binned_examples(
    training, request, monkeypatch
):
    examples = training.examples
    estimator = BoostedTrees(rounds=3, max_depth=3)
    mllib_model = estimator.fit(examples)
    request.getfixturevalue("many_rows")
    monkeypatch.setattr(GBTClassifier, "_fit", refuse)
    blockwise = estimator.fit(examples)
    np.testing.assert_allclose(
        probabilities(blockwise, examples),
        probabilities(mllib_model, examples),
        atol=1e-5,
    )
    np.testing.assert_allclose(
        blockwise.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
        atol=1e-5,
    )
    assert get_binned_examples(examples, training.size, 32, 42) is get_binned_examples(
        examples, training.size, 32, 42
    )


def test_forest_and_boosted_trees_share_binned_examples(
    training, many_rows, monkeypatch
):
    monkeypatch.setattr(
        forest_growth, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    examples = training.examples.filter("key < 6000")
    for classifier in (
        Forest(trees=2, max_depth=1),
        BoostedTrees(rounds=2, max_depth=1),
    ):
        assert classifier.fit(examples).totalNumNodes == 6
    assert materialize_spy.call_count == 1


def make_noisy_bag(classes: int, weight: float = 1.0) -> flat_trees.Bag:
    rng, num_rows = np.random.default_rng(3), 4000
    bins = rng.integers(0, 32, (num_rows, 9), np.uint8)
    draws = rng.integers(0, 2**32, num_rows, np.uint32)
    return bootstrap(
        bins,
        rng.integers(0, classes, num_rows),
        np.full(num_rows, weight),
        draws,
        seed=42,
    )


@pytest.mark.parametrize("cells", [flat_trees.MAX_CELLS, 4000])
def test_multi_depth_training_splits_nodes_once_and_matches_separate_training(
    monkeypatch, cells
):
    monkeypatch.setattr(flat_trees, "MAX_CELLS", cells)
    bag = make_noisy_bag(classes=2)
    params = TreeParams(9, 32, 2, 30, 3)
    depths = [10, 20, 30]
    split = Sapling.split
    visited = []
    expected_trees = []
    monkeypatch.setattr(
        Sapling,
        "split",
        lambda tree, counts: visited.extend(tree.frontier) or split(tree, counts),
    )
    for depth in depths:
        expected_trees += [
            tree.packed()
            for tree in Sapling(params._replace(depth=depth), 42).grown(bag, [depth])
        ]
    visited.clear()
    actual_trees = list(Sapling(params, 42).grown(bag, depths))
    assert [tree.depth.max() for tree in actual_trees] == [10, 20, 24]
    assert len(visited) == len(set(visited))
    np.testing.assert_equal([tree.packed() for tree in actual_trees], expected_trees)


@pytest.mark.parametrize(
    ("weight", "bytes_per_count"), [(1.0, 1), (300.0, 2), (0.25, 8)]
)
def test_multiclass_counts_use_smallest_lossless_dtype(weight, bytes_per_count):
    (tree,) = Sapling(TreeParams(9, 32, 40, 30, 3), 42).grown(
        make_noisy_bag(40, weight), [30]
    )
    *_, count_indices, counts = tree.packed()
    np.testing.assert_array_equal(counts[count_indices], tree.counts[tree.feature < 0])
    assert counts.itemsize == bytes_per_count


def test_packed_forest_is_broadcast_once_for_scoring_and_saving(
    spark, training, tmp_path, monkeypatch
):
    forest = Forest(trees=3).fit(training.examples)
    with monkeypatch.context() as patch:
        patch.setattr(
            spark, "createDataFrame", create_df_spy := Mock(wraps=spark.createDataFrame)
        )
        patch.setattr(
            spark.sparkContext,
            "broadcast",
            broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
        )
        forest.save(str(tmp_path / "forest"))
        forest.transform(training.examples)
    assert (create_df_spy.call_count, broadcast_spy.call_count) == (0, 1)
    np.testing.assert_equal(
        type(forest).load(str(tmp_path / "forest")).packed, forest.packed
    )


def test_baseline_and_tuned_forests_share_binned_examples(training, monkeypatch):
    monkeypatch.setattr(
        forest_growth, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    for forest in (
        Forest(trees=1, max_rows=6000),
        Forest(trees=2, max_depth=10, max_rows=6000),
    ):
        assert forest.fit(training.examples).getNumTrees == forest.trees
    assert materialize_spy.call_count == 1
    assert (
        not Forest(max_rows=6000, seed=7)
        .sample(training.examples)
        .sameSemantics(forest.sample(training.examples))
    )
