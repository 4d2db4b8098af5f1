"""Distributed stochastic gradient descent by iterative parameter mixing.

In each pass, every shard of the examples trains a local copy of the parameters, and the copies are averaged by tree
aggregation (McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010). A hash key
determines shard assignment and row order, so task retries and reruns are deterministic.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from holdfast.llm.tasks import share
from holdfast.storage.scratch import materialize

FAN_IN = 16

_SUMS_SCHEMA = "sums binary"


def bounded_sample(df: DataFrame, approx_count: int, max_rows: int) -> DataFrame:
    """Return the distinct rows with the ``max_rows`` smallest values of the hash column ``key``.

    ``approx_count``, the approximate row count of ``df``, is used to prefilter the input to slightly more than the
    sample size, so the full table is never shuffled or sorted.
    """
    fraction = (max_rows + 5 * math.sqrt(max_rows)) / max(approx_count, 1)
    candidates_df = materialize(
        df.filter(col("key") / 2.0**64 + 0.5 <= fraction).distinct()
    )
    (max_key,) = (
        candidates_df.select("key")
        .orderBy("key")
        .limit(max_rows)
        .agg(F.max("key"))
        .first()
    )
    return candidates_df.filter(col("key") <= lit(max_key))


def deal(df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition into one partition per shard by the hash column ``key``, and sort each partition by that key."""
    return df.repartitionById(
        num_shards, pmod("key", lit(num_shards)).cast("int")
    ).sortWithinPartitions("key")


def run_parameter_averaging_pass(
    sharded_df: DataFrame,
    num_shards: int,
    parameters: np.ndarray,
    update_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Run one training pass on each shard and return the weighted average of the resulting parameters.

    ``update_fn`` updates a copy of the parameters in place and returns the shard's weight, its number of examples.
    """
    broadcast_parameters = share(sharded_df.sparkSession, parameters)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_parameters = broadcast_parameters.value.copy()
        weight = update_fn(local_parameters, batches)
        yield _as_batch(np.append(local_parameters, 1).astype(np.float64) * weight)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _as_batch(_total(batches, size))

    size = len(parameters) + 1
    sums_df = sharded_df.mapInArrow(train_shard, _SUMS_SCHEMA)
    while num_shards > FAN_IN:
        num_shards = math.ceil(num_shards / FAN_IN)
        keyed_df = sums_df.withColumn("parent", spark_partition_id() % num_shards)
        sums_df = (
            keyed_df.repartitionById(num_shards, "parent")
            .sortWithinPartitions("sums")
            .mapInArrow(merge, _SUMS_SCHEMA)
        )
    total = _total(sums_df.toArrow().to_batches(), size)
    broadcast_parameters.unpersist()
    return (
        (total[:-1] / total[-1]).astype(parameters.dtype) if total[-1] else parameters
    )


class AdaGrad:
    """AdaGrad optimizer: each parameter's learning rate decays with its accumulated squared gradients."""

    def __init__(
        self, parameters: np.ndarray, rate: float | np.ndarray, damping: float
    ) -> None:
        self._parameters, self._rate = parameters, rate
        self._squares = np.full_like(parameters, damping)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient * gradient
        self._parameters -= self._rate * gradient / np.sqrt(self._squares)


def sum_rows_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` by group id, returning one row for each of ``num_groups`` groups."""
    width = matrix.shape[1]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, matrix.ravel(), num_groups * width).reshape(
        num_groups, width
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _as_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": [sums.tobytes()]})


def _total(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    return sum(
        (
            np.frombuffer(sums.as_buffer())
            for batch in batches
            for sums in batch["sums"]
        ),
        np.zeros(size),
    )
