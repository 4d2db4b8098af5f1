"""Approximate k-nearest-neighbour search over all points, with the complexity of a sort.

Each pass randomly rotates the points, sorts them along a Z-order curve, splits them into equal-sized blocks and
computes exact distances within each block. Nearby points share a block in most passes. Blocks are assigned by rank,
so dense regions and duplicate points cannot skew block sizes.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    posexplode_outer,
    sort_array,
    struct,
)

from holdfast.operators.ordering import add_row_numbers
from holdfast.problem import SEED

NUM_PASSES = 8
BLOCK_ROWS = 2048

_BITS_PER_AXIS = 16

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_neighbours(
    points_df: DataFrame,
    k: int,
    num_passes: int = NUM_PASSES,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """For each integer ``key``, return the keys of the ``k`` other points nearest to its ``vector`` as ``neighbours``.

    Distance is Euclidean, and identical vectors are neighbours at distance 0. Vectors must be finite and have the same
    dimension. If there are too few points, all others are returned; a single point produces no row. The result is
    exact for up to ``block_rows`` points. Beyond that, increasing ``num_passes`` improves recall.
    """

    @arrow_udf("array<binary>")
    def compute_z_values(vectors: pa.Array) -> pa.Array:
        z_values = [
            _compute_z_order(
                _to_matrix(vectors), np.random.default_rng([seed, pass_id])
            )
            for pass_id in range(num_passes)
        ]
        return pa.array(
            [
                [z.tobytes() for z in point_z_values]
                for point_z_values in zip(*z_values)
            ],
            pa.list_(pa.binary()),
        )

    def search_block(block: pa.Table) -> pa.Table:
        return _find_nearest_in_block(block.sort_by("rank"), k)

    z_order_df = points_df.select(
        "key",
        "vector",
        posexplode_outer(compute_z_values("vector")).alias("pass", "place"),
    )
    ranked_df, total_rows = add_row_numbers(
        z_order_df, ["pass", "place", "key"], "rank"
    )
    num_points = max(1, total_rows // num_passes)
    num_blocks = math.ceil(num_points / max(block_rows, 2 * (k + 1)))
    block_id = floor(col("rank") % num_points / num_points * num_blocks).alias("block")
    grouped = ranked_df.select("key", "vector", "rank", "pass", block_id).groupBy(
        "pass", "block"
    )
    candidates_df = grouped.applyInArrow(
        search_block, "key long, neighbour long, distance double"
    )
    nearest = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, k)
    return candidates_df.groupBy("key").agg(nearest["neighbour"].alias("neighbours"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _compute_z_order(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Compute each vector's Z-order value by interleaving its coordinate bits after a random rotation and shift."""
    num_dims = vectors.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    normalised = (
        0.5 + np.arctan(vectors @ rotation + rng.normal(0, 0.5, num_dims)) / np.pi
    )
    quantised = (normalised * (2**_BITS_PER_AXIS - 1)).astype(np.uint16)
    bits = (
        quantised[:, None, :] >> np.arange(_BITS_PER_AXIS, dtype=np.uint16)[::-1, None]
        & 1
    )
    return np.packbits(bits.reshape(len(vectors), -1), axis=1)


def _find_nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    keys = block["key"].to_numpy().astype(np.int64)
    vectors = _to_matrix(block["vector"])
    k = min(k, len(keys) - 1)
    # Omit the query point's squared norm: it is the same for every candidate, so it does not affect the ranking.
    partial_sq_distances = np.square(vectors).sum(axis=1) - 2 * vectors @ vectors.T
    np.fill_diagonal(partial_sq_distances, np.inf)
    query_idx = np.repeat(np.arange(len(keys)), k)
    neighbour_idx = np.argpartition(partial_sq_distances, k, axis=1)[:, :k].ravel()
    distances = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
    return pa.table(
        {
            "key": keys[query_idx],
            "neighbour": keys[neighbour_idx],
            "distance": distances,
        }
    )
