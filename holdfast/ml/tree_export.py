"""Writing flat trees as a saved MLlib ensemble, which any Spark application can load and score in the JVM."""

import json
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.functions.literals import array_literal
from holdfast.ml.flat_trees import RoutingTable, from_bytes, to_bytes

_TREE_MODEL_CLASSES = {
    "gini": "classification.DecisionTreeClassificationModel",
    "variance": "regression.DecisionTreeRegressionModel",
}
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trees_to_dataframe(spark: SparkSession, trees: Sequence[list]) -> DataFrame:
    numbers = np.arange(len(trees), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"treeID": numbers, "tree": [*map(to_bytes, trees)]})
    )


def export_trees(
    path: str,
    kind: type,
    trees: Sequence[list],
    nodes: Callable[[list], pa.StructArray],
    weights: Sequence[float],
    settings: dict,
    sizes: dict[str, int],
) -> None:
    """Write a model that ``kind.load`` reads. ``nodes`` gives the ``node_rows`` of one of the ``trees``."""
    spark = SparkSession.active()
    uid = f"{kind.__name__}_{uuid.uuid4().hex[:12]}"

    def metadata(name: str, params: dict, **extra: int) -> Column:
        fields = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return lit(
            json.dumps({**fields, "paramMap": params, "defaultParamMap": {}, **extra})
        ).alias("metadata")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            own = nodes(from_bytes(row["tree"]))
            yield pa.record_batch(
                {"treeID": np.full(len(own), row["treeID"], np.int32), "nodeData": own}
            )

    table = trees_to_dataframe(spark, trees)
    table.mapInArrow(unpack, _NODE_SCHEMA).write.parquet(f"{path}/data")
    each = metadata(
        _TREE_MODEL_CLASSES[settings["impurity"]],
        {name: settings[name] for name in ("impurity", "maxDepth")},
    )
    weight = array_literal(weights, "double")[col("treeID")].alias("weights")
    table.select("treeID", each, weight).write.parquet(f"{path}/treesMetadata")
    whole = metadata(
        f"classification.{kind.__name__}", settings, numTrees=len(trees), **sizes
    )
    spark.range(0, 1, 1, 1).select(whole).write.text(f"{path}/metadata")


def build_node_rows(
    feature: np.ndarray,
    cut: np.ndarray,
    bounds: Sequence[list[float]],
    prediction: np.ndarray,
    impurity: np.ndarray,
    statistics: np.ndarray,
    weight: np.ndarray,
    gain: np.ndarray,
) -> pa.StructArray:
    routes = RoutingTable(feature, cut)
    thresholds = [
        [bounds[own][last]] if own >= 0 else []
        for own, last in zip(feature.tolist(), cut.tolist())
    ]
    split = {
        "featureIndex": feature.astype(np.int32),
        "leftCategoriesOrThreshold": pa.array(thresholds, pa.list_(pa.float64())),
        "numCategories": np.full(len(feature), -1, np.int32),
    }
    node = {
        "id": np.arange(len(feature), dtype=np.int32),
        "prediction": prediction.astype(float),
        "impurity": impurity,
        "impurityStats": statistics.tolist(),
        "rawCount": weight.round().astype(np.int64),
        "gain": gain,
        "leftChild": np.where(routes.splits, routes.left, -1).astype(np.int32),
        "rightChild": np.where(routes.splits, routes.left + 1, -1).astype(np.int32),
        "split": pa.record_batch(split).to_struct_array(),
    }
    return pa.record_batch(node).to_struct_array()
