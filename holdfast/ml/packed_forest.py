"""A compact random forest model (a few bytes per node) that saves and loads as a ``pyspark.ml`` pipeline stage."""

import sys
import threading
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    col,
    lit,
    transform,
)

from holdfast.ml.column_stage import stage_param
from holdfast.ml.flat_trees import RoutingTable, from_bytes, to_bins, to_bytes
from holdfast.ml.persistence import StageWriter
from holdfast.ml.tree_export import export_trees, build_node_rows
from holdfast.storage.scratch import make_scratch_path

_broadcast_lock = threading.Lock()

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedForest(
    Model,
    HasFeaturesCol,
    HasRawPredictionCol,
    HasProbabilityCol,
    HasPredictionCol,
    MLReadable,
    MLWritable,
):
    """Adds the same columns as MLlib's forest: summed per-tree class probabilities, their mean and the predicted class.

    ``packed`` holds the arrays from ``Sapling.packed`` for each tree. Output columns with an empty name are omitted.
    """

    bounds = stage_param("bounds", "for each feature, the thresholds between its bins")
    maxDepth = stage_param("maxDepth", "the depth at which the trees were stopped")

    def __init__(
        self,
        packed: Sequence[list] = (),
        bounds: Sequence[list[float]] = (),
        depth: int = 0,
    ) -> None:
        super().__init__()
        self.packed = list(packed)
        self._shared: Broadcast | None = None
        self._set(bounds=list(bounds), maxDepth=depth)

    @classmethod
    def union(cls, forests: Sequence["PackedForest"]) -> "PackedForest":
        """Merge forests that were trained with the same bin thresholds."""
        trees = [tree for forest in forests for tree in forest.packed]
        return cls(trees, forests[0].getOrDefault("bounds"), forests[0].getMaxDepth())

    @property
    def getNumTrees(self) -> int:
        return len(self.packed)

    @property
    def totalNumNodes(self) -> int:
        return sum(len(feature) for feature, *_ in self.packed)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's weighted Gini decrease, normalised per tree and averaged over the trees that have splits."""
        bounds = self.getOrDefault("bounds")
        importances = np.zeros(len(bounds))
        for tree in self.packed:
            routes, counts, _, gain = _compute_node_statistics(*tree)
            decrease = np.bincount(
                tree[0][routes.splits],
                (gain * counts.sum(axis=1))[routes.splits],
                len(bounds),
            )
            importances += decrease / (decrease.sum() or 1)
        return DenseVector(importances / (importances.sum() or 1))

    def getMaxDepth(self) -> int:
        return self.getOrDefault("maxDepth")

    def getMinWeightFractionPerNode(self) -> float:
        """Return 0.0, since no minimum node weight is enforced when splitting."""
        return 0.0

    def setRawPredictionCol(self, name: str) -> "PackedForest":
        return self._set(rawPredictionCol=name)

    def setProbabilityCol(self, name: str) -> "PackedForest":
        return self._set(probabilityCol=name)

    def setPredictionCol(self, name: str) -> "PackedForest":
        return self._set(predictionCol=name)

    def write(self) -> StageWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)

    def export(self, path: str) -> None:
        """Save the trees in the format ``RandomForestClassificationModel.load`` reads, for use without this package."""
        bounds = self.getOrDefault("bounds")

        def build_nodes(tree: list) -> pa.StructArray:
            _, counts, impurity, gain = _compute_node_statistics(*tree)
            return build_node_rows(
                *tree[:2],
                bounds,
                counts.argmax(axis=1),
                impurity,
                counts,
                counts.sum(axis=1),
                gain,
            )

        params = {
            "impurity": "gini",
            "maxDepth": self.getMaxDepth(),
            "numTrees": self.getNumTrees,
        }
        metadata = {
            "numFeatures": len(bounds),
            "numClasses": self.packed[0][-1].shape[1],
        }
        weights = [1.0] * self.getNumTrees
        export_trees(
            path,
            RandomForestClassificationModel,
            self.packed,
            build_nodes,
            weights,
            params,
            metadata,
        )

    def to_mllib(self) -> RandomForestClassificationModel:
        """Convert to the equivalent MLlib model, which scores in the JVM but allocates several objects per node."""
        self.export(path := make_scratch_path(SparkSession.active(), "forest"))
        return RandomForestClassificationModel.load(path)

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the trees once and reuse the broadcast variable for all scoring and saving."""
        with _broadcast_lock:
            self._shared = self._shared or spark.sparkContext.broadcast(self.packed)
            return self._shared

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self._broadcast(dataset.sparkSession)
        bounds = self.getOrDefault("bounds")

        @arrow_udf("array<double>")
        def forest_votes(vectors: pa.Array) -> pa.Array:
            result = sum_tree_votes(
                trees.value,
                to_bins(vectors.flatten().to_numpy().reshape(-1, len(bounds)), bounds),
            )
            return pa.FixedSizeListArray.from_arrays(
                result.ravel(), result.shape[1]
            ).cast(pa.list_(pa.float64()))

        votes = col("_votes")
        total = col("_all_votes")
        outputs = {
            self.getRawPredictionCol(): array_to_vector(votes),
            self.getProbabilityCol(): array_to_vector(
                transform(votes, lambda x: x / total)
            ),
            self.getPredictionCol(): (array_position(votes, array_max(votes)) - 1).cast(
                "double"
            ),
        }
        scored = dataset.withColumn(
            "_votes", forest_votes(vector_to_array(col(self.getFeaturesCol())))
        )
        scored = scored.withColumn(
            "_all_votes", aggregate(votes, lit(0.0), lambda acc, x: acc + x)
        )
        return scored.withColumns(
            {name: value for name, value in outputs.items() if name}
        ).drop("_votes", "_all_votes")


class _Writer(StageWriter):
    def saveImpl(self, path: str) -> None:
        trees = self.instance._broadcast(self.sparkSession)

        def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_id in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                yield pa.record_batch(
                    {
                        "treeID": np.int32([tree_id]),
                        "tree": [to_bytes(trees.value[tree_id])],
                    }
                )

        tree_ids = self.sparkSession.range(self.instance.getNumTrees)
        tree_ids.mapInArrow(serialise, "treeID int, tree binary").write.parquet(
            f"{path}/trees"
        )
        super().saveImpl(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> PackedForest:
        forest = super().load(path)
        tree_rows = self.sparkSession.read.parquet(f"{path}/trees").collect()
        forest.packed = [from_bytes(tree) for _, tree in sorted(tree_rows)]
        return forest


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-300)


def sum_tree_votes(trees: Sequence[list], bins: np.ndarray) -> np.ndarray:
    """For each row of ``bins``, sum the class probabilities of the leaves it reaches across all trees."""
    flat_bins = bins.ravel()
    offsets = np.arange(len(bins)) * bins.shape[1]
    votes = np.zeros((len(bins), trees[0][-1].shape[1]))
    for feature, cut, count_ids, counts in trees:
        lookup = np.zeros(len(feature), np.intp)
        lookup[np.flatnonzero(feature < 0)] = count_ids
        votes += _normalise_counts(counts).take(
            lookup.take(RoutingTable(feature, cut).ends(flat_bins, offsets)), axis=0
        )
    return votes


def _compute_node_statistics(
    feature: np.ndarray, cut: np.ndarray, count_ids: np.ndarray, leaf_counts: np.ndarray
) -> tuple:
    """Return a tree's routing table and each node's class counts, Gini impurity and gain."""
    routes = RoutingTable(feature, cut)
    counts = np.zeros((len(feature), leaf_counts.shape[1]))
    counts[~routes.splits] = leaf_counts[count_ids]
    left = routes.left[routes.splits]
    while (
        counts[routes.splits] != (child_totals := counts[left] + counts[left + 1])
    ).any():
        counts[routes.splits] = child_totals
    weight = counts.sum(axis=1)
    impurity = 1 - np.square(_normalise_counts(counts)).sum(axis=1)
    weighted = weight * impurity
    gain = np.full(len(feature), -1.0)
    gain[routes.splits] = (
        weighted[routes.splits] - weighted[left] - weighted[left + 1]
    ) / weight[routes.splits]
    return routes, counts, impurity, gain
