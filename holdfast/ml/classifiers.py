"""Configurations for the random forest, gradient-boosted trees and logistic regression classifiers.

Each ``fit`` takes training examples: rows with a ``key``, a ``features`` vector, a ``label`` and an optional
``weight``. Labels are 0 or 1; random forests also support multiclass labels, numbered from 0.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.boosting import boost
from holdfast.ml.forest_growth import (
    MAX_EXAMPLES_PER_GROUP,
    get_or_compute,
    get_binned_examples,
)
from holdfast.ml.packed_forest import PackedForest
from holdfast.operators.splitting import RandomOrder
from holdfast.problem import SEED
from holdfast.session import run_concurrently
from holdfast.storage.scratch import materialize

DEEPEST = 30
MAX_BINS = 32
MAX_FOREST_ROWS = 100_000
TREES_PER_BATCH = 25
SMALL_TASK_EXAMPLES = 8000
MAX_EXAMPLES_PER_TASK = 1_000_000
# Within either of these limits, a tree is small enough to store one object per node.
SMALL_TREE_DEPTH = 8
SMALL_TREE_EXAMPLES = 5000
# Up to this size, each of the many jobs that MLlib's boosting launches has only two or three tasks.
SMALL_BOOSTING_EXAMPLES = 20_000

ForestModel = RandomForestClassificationModel | PackedForest


class Classifier(Protocol):
    def fit(self, examples: DataFrame) -> Model: ...


def partition_deterministically(
    examples: DataFrame, size: int, tasks: int | None = None
) -> DataFrame:
    """Materialize ``size`` examples in ``tasks`` partitions, partitioned and sorted by ``key`` alone.

    Seeded MLlib fits depend on the partition layout, so this makes models reproducible across input files and clusters.
    A pass costs rows / tasks to scan plus tasks to merge, so the default scales with the square root of the row count.
    Each task also deserialises all active nodes, which costs more than scanning under ``SMALL_TASK_EXAMPLES`` rows.
    """
    target_tasks = min(math.sqrt(size) / 40, size / SMALL_TASK_EXAMPLES)
    tasks = tasks or math.ceil(max(2, target_tasks, size / MAX_EXAMPLES_PER_TASK))
    return materialize(examples.repartition(tasks, "key").sortWithinPartitions("key"))


def _get_weight_params(examples: DataFrame) -> dict[str, str]:
    return {"weightCol": "weight"} if "weight" in examples.columns else {}


class _ForestModel(RandomForestClassificationModel):
    """Creates the Python wrappers for its trees lazily. The base class creates them eagerly, which takes seconds."""

    trees = property(RandomForestClassificationModel.trees.func)


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """A random forest on bootstrap samples, with Gini splits among floor(sqrt(features)) random features.

    ``max_depth=None`` uses MLlib's maximum depth, with no other stopping criterion. Tree size then scales with the
    training data, by about one node per four noisy rows, and the model must fit in every executor's memory. Training
    is therefore limited to ``max_rows`` examples, sampled by a seeded hash of their keys. ``max_rows=None`` uses all.

    MLlib holds several objects per node in a single process and resends them all at every level, so it is only used
    for small trees. Large trees are trained inside tasks with the same algorithm and returned as a ``PackedForest``.
    MLlib also caches several objects per row and batch, so on large datasets small trees are trained inside tasks too,
    then converted to an MLlib model.
    """

    trees: int = 100
    max_depth: int | None = None
    max_bins: int = MAX_BINS
    max_rows: int | None = MAX_FOREST_ROWS
    seed: int = SEED

    @property
    def depth(self) -> int:
        return DEEPEST if self.max_depth is None else self.max_depth

    @property
    def batches(self) -> tuple["Forest", ...]:
        """The sub-forests that make up this forest. A larger forest with the same settings starts with these."""
        # MLlib adds the partition index to the seed, so batch seeds must be spaced far apart.
        seeds = {
            offset: self.seed + offset * 2**32
            for offset in range(0, self.trees, TREES_PER_BATCH)
        }
        return tuple(
            replace(
                self,
                trees=min(TREES_PER_BATCH, self.trees - offset),
                max_depth=self.depth,
                seed=seed,
            )
            for offset, seed in seeds.items()
        )

    @property
    def seeds(self) -> range:
        """The per-tree seeds for a batch that is trained inside tasks."""
        return range(self.seed, self.seed + self.trees)

    def has_small_trees(self, size: int) -> bool:
        return size <= SMALL_TREE_EXAMPLES or self.depth <= SMALL_TREE_DEPTH

    def is_grown_by_tree(self, size: int) -> bool:
        """Return whether each tree is trained entirely within one task, given a sample of ``size`` examples."""
        return size <= MAX_EXAMPLES_PER_GROUP and not self.has_small_trees(size)

    def fit(self, examples: DataFrame) -> ForestModel:
        """Train the batches and merge them into one model."""
        return _merge_forests(
            examples.sparkSession, self.fit_batches(examples, self.batches)
        )

    def fit_batches(
        self, examples: DataFrame, batches: Sequence["Forest"]
    ) -> list[ForestModel]:
        """Train batches of this forest's depth concurrently on its sample of the examples.

        Executors sit idle while MLlib serialises all unfinished trees between levels. Running batches concurrently
        makes use of that idle time.
        """
        sample_df = self.sample(examples)
        spark = sample_df.sparkSession
        size = sample_df.count()
        is_small = self.has_small_trees(size)
        if is_small and size <= MAX_EXAMPLES_PER_GROUP:
            return run_concurrently(
                spark, [partial(batch._grow, sample_df) for batch in batches]
            )
        seeds = [batch.seeds for batch in batches]
        forests = get_binned_examples(
            sample_df, size, self.max_bins, self.seed
        ).forests(seeds, self.depth)
        return (
            run_concurrently(spark, [forest.to_mllib for forest in forests])
            if is_small
            else forests
        )

    def sample(self, examples: DataFrame) -> DataFrame:
        """Return the training sample. It is cached, so forests that draw the same sample reuse it and its bins."""
        if self.max_rows is None or examples.count() <= self.max_rows:
            return examples
        return get_or_compute(
            examples, ("sample", self.max_rows, self.seed), self._draw
        )

    def _draw(self, examples: DataFrame) -> DataFrame:
        is_sampled = RandomOrder(examples, "key", f"forest-{self.seed}").first(
            {None: self.max_rows}
        )
        return partition_deterministically(examples.filter(is_sampled), self.max_rows)

    def _grow(self, examples: DataFrame) -> RandomForestClassificationModel:
        feature_count = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        return _ForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.max_bins,
            featureSubsetStrategy=str(math.isqrt(feature_count)),
            # In deep trees, caching each row's node id is cheaper than traversing from the root again.
            cacheNodeIds=self.depth > 10,
            seed=self.seed,
            **_get_weight_params(examples),
        ).fit(examples)


def _merge_forests(spark: SparkSession, forests: list[ForestModel]) -> ForestModel:
    if len(forests) == 1:
        return forests[0]
    if isinstance(forests[0], PackedForest):
        return PackedForest.union(forests)
    first = forests[0]
    java_package = spark._jvm.org.apache.spark.ml.classification
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    java_trees = first._new_java_array(
        trees, java_package.DecisionTreeClassificationModel
    )
    merged = java_package.RandomForestClassificationModel(
        first.uid, java_trees, first.numFeatures, first.numClasses
    )
    merged.set(merged.numTrees(), len(trees))
    return first._copyValues(_ForestModel(merged), {first.numTrees: len(trees)})


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees.

    Each tree level in each round needs a full pass over the data, so the defaults use few rounds and a high learning
    rate. MLlib re-bins the data on every fit, caches several objects per row and launches a job per pass, so it is
    only used for small datasets. Larger ones are trained in blocks.
    """

    rounds: int = 10
    max_depth: int = 4
    learning_rate: float = 0.4
    seed: int = SEED

    def fit(self, examples: DataFrame) -> GBTClassificationModel:
        if (size := examples.count()) > min(
            SMALL_BOOSTING_EXAMPLES, MAX_EXAMPLES_PER_GROUP
        ):
            binned = get_binned_examples(examples, size, MAX_BINS, self.seed)
            return boost(binned, self.rounds, self.max_depth, self.learning_rate)
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
            **_get_weight_params(examples),
        ).fit(examples)


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression.

    Minimises the mean log loss plus ``penalty`` times the sum of squared coefficients, excluding the intercept.
    """

    penalty: float = 0.0005
    tolerance: float = 1e-5

    def fit(self, examples: DataFrame) -> LogisticRegressionModel:
        # Cast to drop the label metadata: if it declares two classes and only 0 occurs, MLlib predicts 1.
        # MLlib counts the classes from the data here anyway.
        train_df = examples.withColumn("label", examples["label"].cast("double"))
        return LogisticRegression(
            regParam=2 * self.penalty,
            tol=self.tolerance,
            maxIter=1000,
            standardization=False,
            **_get_weight_params(examples),
        ).fit(train_df)
