"""Distributed random forest training. Features are binned once and reused for all trees."""

import math
import sys
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import TypeVar
from weakref import WeakKeyDictionary, ref

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from holdfast.ml.flat_trees import (
    TreeParams,
    Sapling,
    bootstrap,
    from_bytes,
    to_bins,
    to_bytes,
)
from holdfast.ml.packed_forest import PackedForest
from holdfast.session import memoize
from holdfast.storage.scratch import materialize

T = TypeVar("T")

MAX_EXAMPLES_PER_GROUP = 250_000
THRESHOLD_EXAMPLES = 10_000
_BATCHES_PER_BLOCK = 2
_TREE_SCHEMA = "seed bigint, arrays binary"

_stored: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BinnedExamples:
    """A training set of ``size`` examples, stored as blocks of bin indices.

    As in MLlib, bin thresholds are quantiles of a sample of about ``THRESHOLD_EXAMPLES`` examples, or ``max_bins``
    squared if that is larger. Splits are then chosen from these thresholds using all examples.
    """

    def __init__(
        self, examples: DataFrame, size: int, max_bins: int, seed: int
    ) -> None:
        df = _select_training_columns(examples)
        sampled = df.filter(
            pmod(xxhash64("draw", lit(seed)), lit(size))
            < max(THRESHOLD_EXAMPLES, max_bins**2)
        )
        sample_table = (
            sampled.select("values").toArrow()
            or df.select("values").orderBy("values").limit(1).toArrow()
        )
        thresholds = [
            _compute_bin_thresholds(column, max_bins)
            for column in _to_matrix(sample_table["values"]).T
        ]
        declared_classes = (
            examples.schema["label"].metadata.get("ml_attr", {}).get("num_vals")
        )
        num_classes = declared_classes or max(df.agg(F.max("label")).first()[0] + 1, 2)
        self.size = size
        self.thresholds = thresholds
        self.classes = num_classes
        self.features = len(thresholds)
        self.bins = max(map(len, thresholds)) + 1
        self.blocks = self.blocks_of(examples)

    @property
    def fits_one_group(self) -> bool:
        return self.size <= MAX_EXAMPLES_PER_GROUP

    def blocks_of(self, examples: DataFrame) -> DataFrame:
        """Bin ``examples`` using the fitted thresholds and serialize them into blocks."""
        thresholds = self.thresholds
        num_classes = self.classes

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in map(
                pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)
            ):
                labels, weights, row_hashes = (
                    table[name].to_numpy() for name in ("label", "weight", "draw")
                )
                bins = to_bins(_to_matrix(table["values"]), thresholds)
                block = (
                    bins,
                    labels.astype(np.min_scalar_type(num_classes)),
                    weights,
                    row_hashes.view(np.uint32),
                )
                yield pa.record_batch({"block": [to_bytes(block)]})

        return _select_training_columns(examples).mapInArrow(to_blocks, "block binary")

    def trees(self, tree_specs: Collection[tuple[int, int]]) -> DataFrame:
        """Return packed tree ``arrays`` for each (``seed``, ``depth``) pair. The examples must fit in one group."""
        depths = {
            seed: [depth for _, depth in specs]
            for seed, specs in groupby(sorted(tree_specs), itemgetter(0))
        }
        return _grow_by_tree(
            self.blocks, self._rules(max(depth for _, depth in tree_specs)), depths
        )

    def forests(
        self, forest_seeds: Sequence[Sequence[int]], depth: int
    ) -> list[PackedForest]:
        """Train one forest per list in ``forest_seeds``, with one tree per seed."""
        distinct_seeds = sorted({seed for seeds in forest_seeds for seed in seeds})
        if self.fits_one_group:
            trees = _collect_trees(
                self.trees([(seed, depth) for seed in distinct_seeds]).drop("depth")
            )
        else:
            trees = _grow_by_level(self.blocks, self._rules(depth), distinct_seeds)
        return [
            PackedForest([trees[seed] for seed in seeds], self.thresholds, depth)
            for seeds in forest_seeds
        ]

    def _rules(self, depth: int) -> TreeParams:
        return TreeParams(
            self.features,
            self.bins,
            self.classes,
            depth,
            tried=math.isqrt(self.features),
        )


def get_or_compute(
    examples: DataFrame, name: Hashable, compute: Callable[[DataFrame], T]
) -> T:
    """Return ``compute(examples)``, cached under ``name`` until ``examples`` is garbage collected."""
    examples_ref = ref(examples)
    return _stored.setdefault(examples, {}).setdefault(
        name, memoize(lambda: compute(examples_ref()))
    )()


def get_binned_examples(
    examples: DataFrame, size: int, max_bins: int, seed: int
) -> BinnedExamples:
    """Return the binned examples, materialized in shared storage and cached until ``examples`` is garbage collected."""

    def bin_and_materialize(df: DataFrame) -> BinnedExamples:
        binned = BinnedExamples(df, size, max_bins, seed)
        # A pass costs rows / tasks to aggregate plus tasks to merge, so scale the partition count with sqrt(rows).
        binned.blocks = materialize(binned.blocks).coalesce(
            math.ceil(math.sqrt(size) / 150)
        )
        return binned

    return get_or_compute(examples, ("bins", max_bins, seed), bin_and_materialize)


def concat_blocks(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Deserialize the blocks and concatenate their bins, labels, weights and row hashes."""
    return [np.concatenate(parts) for parts in zip(*map(from_bytes, blocks))]


def _select_training_columns(examples: DataFrame) -> DataFrame:
    values = vector_to_array(col("features"))
    return examples.select(
        values.alias("values"),
        col("label").cast("int"),
        (col("weight") if "weight" in examples.columns else lit(1))
        .cast("double")
        .alias("weight"),
        F.hash("key", values).alias("draw"),
    )


def _grow_by_tree(
    blocks: DataFrame, params: TreeParams, depths_by_seed: dict[int, list[int]]
) -> DataFrame:
    """Train whole trees in parallel, assigning seeds round-robin to groups that each copy the blocks (a few MB)."""
    seeds = list(depths_by_seed)
    num_groups = min(
        len(seeds), 2 * blocks.sparkSession.sparkContext.defaultParallelism
    )

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        block = concat_blocks(table["block"].to_pylist())
        for seed in seeds[table["group"][0].as_py() :: num_groups]:
            for tree in Sapling(params, seed).grown(
                bootstrap(*block, seed), depths_by_seed[seed]
            ):
                arrays = to_bytes(tree.packed())
                yield pa.record_batch(
                    {"seed": [seed], "depth": [tree.rules.depth], "arrays": [arrays]}
                )

    replicated = blocks.withColumn(
        "group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    grouped = replicated.repartitionById(num_groups, "group").groupBy("group")
    return grouped.applyInArrow(grow_trees, "seed bigint, depth bigint, arrays binary")


def _grow_by_level(
    blocks: DataFrame, params: TreeParams, seeds: list[int]
) -> dict[int, list[np.ndarray]]:
    """Train level-wise without shuffling the blocks. Each pass adds a level to as many trees as fit in a task."""
    finished = {}
    for seed_batch in batched(
        seeds, math.ceil(params.nodes_at_once / 2 ** (params.depth - 1))
    ):
        active_trees = [Sapling(params, seed) for seed in seed_batch]
        while active_trees:
            trees = _grow_next_level(blocks, params, active_trees)
            finished |= {
                tree.seed: tree.packed() for tree in trees if not len(tree.frontier)
            }
            active_trees = [tree for tree in trees if len(tree.frontier)]
    return finished


def _grow_next_level(
    blocks: DataFrame, params: TreeParams, active_trees: list[Sapling]
) -> list[Sapling]:
    """Build partial frontier histograms in each task, then sum them by tree and split the frontier nodes."""
    bc_trees = blocks.sparkSession.sparkContext.broadcast(
        {tree.seed: tree.arrays for tree in active_trees}
    )

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Sapling(params, *entry) for entry in bc_trees.value.items()]
        histograms = {}
        for block in (
            from_bytes(content.as_py())
            for batch in batches
            for content in batch["block"]
        ):
            for tree in trees:
                bag = bootstrap(*block, tree.seed)
                node_ids = np.zeros(len(bag.starts), np.intp)
                for _ in range(tree.depth[tree.frontier[-1]]):
                    node_ids = tree.routes.step(bag.bins, bag.starts, node_ids)
                histograms[tree.seed] = histograms.get(tree.seed, 0) + tree.histogram(
                    bag, node_ids
                )
        yield from _serialize_trees(
            (seed, [hist]) for seed, hist in histograms.items()
        ).to_batches()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hist = 0
        for batch in batches:
            seed = batch["seed"][0].as_py()
            hist = sum(
                (from_bytes(content.as_py())[0] for content in batch["arrays"]), hist
            )
        yield from _serialize_trees(
            [(seed, Sapling(params, seed, bc_trees.value[seed]).split(hist).arrays)]
        ).to_batches()

    grown = _collect_trees(
        blocks.mapInArrow(aggregate, _TREE_SCHEMA)
        .groupBy("seed")
        .applyInArrow(split, _TREE_SCHEMA)
    )
    bc_trees.unpersist()
    return [Sapling(params, *entry) for entry in grown.items()]


def _serialize_trees(entries: Iterable[tuple[int, Sequence[np.ndarray]]]) -> pa.Table:
    rows = [{"seed": seed, "arrays": to_bytes(arrays)} for seed, arrays in entries]
    return pa.Table.from_pylist(
        rows, pa.schema({"seed": pa.int64(), "arrays": pa.binary()})
    )


def _collect_trees(trees: DataFrame) -> dict[int, list[np.ndarray]]:
    return {seed: from_bytes(content) for seed, content in trees.collect()}


def _to_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().flatten().to_numpy().reshape(len(values), -1)


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> list[float]:
    """Return the midpoints between adjacent distinct values.

    With more than ``max_bins`` distinct values, keep only the midpoints nearest the quantiles.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > max_bins:
        ranks = np.arange(1, max_bins) * len(values) / max_bins
        nearest = (
            np.interp(ranks, np.cumsum(counts)[:-1], np.arange(len(midpoints)))
            .round()
            .astype(int)
        )
        midpoints = midpoints[np.unique(nearest)]
    return midpoints.tolist()
