"""A factorization machine for sparse features (Rendle, "Factorization Machines", 2010).

A row's log-odds are the sum of a bias, a linear term per feature, and pairwise interactions weighted by the inner
product of the features' latent factors. With rank 0, the model reduces to logistic regression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from holdfast.llm.tasks import list_array, struct_array
from holdfast.llm.training import (
    AdaGrad,
    run_parameter_averaging_pass,
    deal,
    sigmoid,
    sum_rows_by_group,
)
from holdfast.storage.scratch import materialize

FEATURES_TYPE = pa.list_(pa.struct({"column": pa.int32(), "value": pa.float32()}))

_INIT_SCALE = 0.05


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row index."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    @classmethod
    def from_arrow(cls, features: pa.ListArray) -> "SparseRows":
        columns, values = (field.to_numpy() for field in features.flatten().flatten())
        return cls(
            pc.list_parent_indices(features).to_numpy(), columns, values, len(features)
        )

    def to_arrow(self) -> pa.ListArray:
        entries = struct_array(
            column=self.columns.astype(np.int32), value=self.values.astype(np.float32)
        )
        return list_array(self.rows, entries, self.count)

    def keeping(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.rows[mask], self.columns[mask], self.values[mask], self.count
        )


class FactorizationMachine:
    """A factorization machine. ``parameters`` stores the bias, then each feature's weight and ``rank`` factors."""

    def __init__(self, parameters: np.ndarray, rank: int) -> None:
        self.parameters, self.rank = parameters, rank

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    def gradient(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed cross-entropy loss. Soft labels in [0, 1] are supported."""
        probabilities, terms, row_sums = self._forward(features)
        grads = row_sums[features.rows] - terms
        grads[:, 0] = 1
        errors = probabilities - labels
        grads *= (errors[features.rows] * features.values)[:, None]
        return np.append(
            errors.sum(), sum_rows_by_group(features.columns, grads, len(self._table))
        )

    @property
    def _table(self) -> np.ndarray:
        return self.parameters[1:].reshape(-1, 1 + self.rank)

    def _forward(
        self, features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self._table[features.columns] * features.values[:, None]
        row_sums = sum_rows_by_group(features.rows, terms, features.count)
        # The sum of pairwise interactions equals (square of the sum - sum of squares) / 2.
        sum_of_squares = np.bincount(
            features.rows,
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]),
            features.count,
        )
        interactions = (np.square(row_sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return (
            sigmoid(self.parameters[0] + row_sums[:, 0] + interactions),
            terms,
            row_sums,
        )


@dataclass(frozen=True)
class FMSettings:
    """Training hyperparameters. ``dropout`` is the fraction of a row's features masked to reduce co-adaptation."""

    rank: int = 0
    passes: int = 3
    min_steps: int = 60
    batch_rows: int = 128
    shard_rows: int = 8192
    rate: float = 0.5
    factor_rate: float = 0.1
    factor_decay: float = 0.1
    dropout: float = 0.0
    seed: int = 42


def fit_factorization_machine(
    train_df: DataFrame, num_features: int, settings: FMSettings
) -> FactorizationMachine:
    """Fit a model on rows with a hash ``key``, a ``label`` and sparse ``features`` of dimension ``num_features``.

    If the training set is empty, the model always predicts 0.5.
    """
    num_shards = max(1, math.ceil(train_df.count() / settings.shard_rows))
    sharded_df = materialize(
        deal(
            train_df.select("key", col("label").cast("double"), "features"), num_shards
        )
    )
    count, positives = sharded_df.agg(F.count("*"), zeroifnull(F.sum("label"))).first()
    weights = np.zeros((num_features, 1 + settings.rank))
    weights[:, 1:] = np.random.default_rng(settings.seed).normal(
        0, _INIT_SCALE * bool(count), (num_features, settings.rank)
    )
    parameters = np.append(math.log((positives + 1) / (count - positives + 1)), weights)

    for epoch in range(settings.passes):
        parameters = run_parameter_averaging_pass(
            sharded_df, num_shards, parameters, partial(_train_shard, settings, epoch)
        )
    return FactorizationMachine(parameters, settings.rank)


def _train_shard(
    settings: FMSettings,
    number: int,
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> int:
    if not (batches := list(batches)):
        return 0
    shard = pa.concat_batches(batches)
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng([settings.seed, number])
    is_factor = np.append(
        False, np.arange(len(parameters) - 1) % (1 + settings.rank) > 0
    )
    model = FactorizationMachine(parameters, settings.rank)
    optimizer = AdaGrad(
        parameters,
        np.where(is_factor, settings.factor_rate, settings.rate),
        damping=0.1,
    )

    num_steps = max(settings.min_steps, math.ceil(len(shard) / settings.batch_rows))
    for batch_idx in np.resize(
        rng.permutation(len(shard)), (num_steps, min(settings.batch_rows, len(shard)))
    ):
        features = SparseRows.from_arrow(shard["features"].take(batch_idx))
        masked_features = features.keeping(
            rng.random(len(features.rows)) >= settings.dropout
        )
        optimizer.step(
            model.gradient(masked_features, labels[batch_idx])
            + settings.factor_decay * is_factor * parameters
        )
    return len(shard)
