"""Task-local decision tree operations: building histograms, splitting open nodes and routing rows to leaves.

A tree is stored as parallel arrays of nodes in breadth-first order, so the children of its k-th split are nodes 2k + 1
and 2k + 2. Every random value is a hash of the tree's seed and a row or node, so the resulting tree does not depend on
how its rows are partitioned across tasks.
"""

import io
import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

LEAF, OPEN = -1, -2
MAX_CELLS = 2**21

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
_POISSON = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16).astype(
    np.uint8
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_bytes(arrays: Sequence[np.ndarray]) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def from_bytes(content: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(content)).values())


def to_bins(features: np.ndarray, thresholds: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index, which is the number of that feature's thresholds below the value."""
    bins = np.column_stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(thresholds, features.T)
        ]
    )
    return bins.astype(np.min_scalar_type(max(map(len, thresholds))))


def _hash_with_seed(values: np.ndarray, seed: int) -> np.ndarray:
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(
        seed * 0xD1B54A32D192ED03 % 2**64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(factor)
    return mixed ^ (mixed >> 31)


class Bag(NamedTuple):
    """The training sample for one tree. ``starts`` holds each row's offset into the flattened ``bins``."""

    bins: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Bag":
        return Bag(
            self.bins,
            self.starts.take(indices),
            self.labels.take(indices),
            self.weights.take(indices),
        )


def bootstrap(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    row_hashes: np.ndarray,
    seed: int,
) -> Bag:
    """Draw a Poisson bootstrap sample, deriving each row's repeat count from its 32-bit hash and the seed."""
    factor = _hash_with_seed(np.array([-1]), seed).astype(np.uint32) | 1
    repeats = _POISSON.take((row_hashes * factor) >> 16)
    rows = np.flatnonzero(repeats > 0)
    return Bag(
        bins.ravel(),
        rows * bins.shape[1],
        labels.take(rows).astype(np.intp),
        (weights * repeats).take(rows),
    )


class RoutingTable:
    """Routes rows from each node to its children. Nodes without a split route to themselves."""

    def __init__(self, feature: np.ndarray, split_bin: np.ndarray) -> None:
        self.splits = feature >= 0
        self.left = np.where(
            self.splits, 2 * np.cumsum(self.splits) - 1, np.arange(len(feature))
        )
        self._feature = np.maximum(feature, 0).astype(np.intp)
        self._cut = np.where(self.splits, split_bin, np.iinfo(split_bin.dtype).max)

    def step(
        self, bins: np.ndarray, offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        return self.left.take(node_ids) + (
            bins.take(offsets + self._feature.take(node_ids)) > self._cut.take(node_ids)
        )

    def ends(self, bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the terminal node that each row reaches."""
        terminal_ids = np.zeros(len(offsets), np.intp)
        rows = np.arange(len(offsets))
        node_ids = terminal_ids.copy()
        while len(rows):
            for _ in range(5):
                node_ids = self.step(bins, offsets, node_ids)
            terminal_ids[rows] = node_ids
            active = np.flatnonzero(self.splits.take(node_ids))
            rows = rows.take(active)
            offsets = offsets.take(active)
            node_ids = node_ids.take(active)
        return terminal_ids


class TreeParams(NamedTuple):
    features: int
    bins: int
    classes: int
    depth: int
    tried: int

    @property
    def node_shape(self) -> tuple[int, int, int]:
        """The shape of one node's histogram: (candidate features, classes, bins)."""
        return self.tried, self.classes, self.bins

    @property
    def nodes_at_once(self) -> int:
        return max(1, MAX_CELLS // math.prod(self.node_shape))


class Sapling:
    """A decision tree under construction.

    Each node has a ``feature``, a ``cut`` (the highest bin routed left), a ``depth`` and class ``counts``.
    """

    def __init__(
        self, params: TreeParams, seed: int, arrays: Sequence[np.ndarray] = ()
    ) -> None:
        self.rules, self.seed = params, seed
        self.arrays = self.feature, self.cut, self.depth, self.counts = arrays or (
            np.full(1, OPEN, np.min_scalar_type(-params.features)),
            np.zeros(1, np.min_scalar_type(params.bins)),
            np.zeros(1, np.int16),
            np.zeros((1, params.classes)),
        )
        self.routes = RoutingTable(self.feature, self.cut)
        self.frontier = np.flatnonzero(self.feature == OPEN)[: params.nodes_at_once]
        sort_keys = _hash_with_seed(
            self.frontier[:, None] * params.features + np.arange(params.features), seed
        )
        self._tried = sort_keys.argsort(axis=1).T[: params.tried].copy()

    def histogram(self, bag: Bag, node_ids: np.ndarray) -> np.ndarray:
        """Sum row weights by candidate feature, class, bin and frontier node. ``node_ids`` holds each row's node."""
        width, (_, num_classes, num_bins) = len(self.frontier), self.rules.node_shape
        # Rows outside the frontier go to an extra slot that is discarded.
        slots = np.full(len(self.feature), width)
        slots[self.frontier] = np.arange(width)
        slot = slots.take(node_ids)
        cell_offsets = (slot * num_classes + bag.labels) * num_bins
        hist = np.empty((*self.rules.node_shape, width))
        for candidates, feature_hist in zip(self._tried, hist):
            cells = cell_offsets + bag.bins.take(
                bag.starts + np.append(candidates, 0).take(slot)
            )
            weights = np.bincount(
                cells, bag.weights, (width + 1) * num_classes * num_bins
            )
            feature_hist[:] = weights.reshape(-1, num_classes, num_bins)[
                :width
            ].transpose(1, 2, 0)
        return hist

    def split(self, histogram: np.ndarray) -> "Sapling":
        """Split each frontier node on the highest Gini gain, or mark it as a leaf if no split has positive gain."""
        left = histogram.copy()
        for cut in range(1, self.rules.bins):
            left[:, :, cut] += left[:, :, cut - 1]
        total = left[0, :, -1]
        right = left[:, :, -1:] - left
        purity = (self._purity(left) + self._purity(right)).reshape(
            -1, len(self.frontier)
        )
        has_gain = purity.max(axis=0) > self._purity(total[None])[0] * (1 + 1e-12)
        slot = np.flatnonzero(has_gain)
        best, cut = np.divmod(purity.argmax(axis=0)[slot], self.rules.bins)

        child_counts = np.stack(
            [left[best, :, cut, slot], right[best, :, cut, slot]], axis=1
        ).reshape(-1, len(total))
        depth = np.repeat(self.depth[self.frontier[slot]] + 1, 2)
        state = np.where(
            (depth < self.rules.depth) & self._is_mixed(child_counts), OPEN, LEAF
        )
        children = (state, np.zeros(len(state)), depth, child_counts)
        arrays = [
            np.concatenate([old, new.astype(old.dtype)])
            for old, new in zip(self.arrays, children)
        ]
        features, cuts, _, counts = arrays
        features[self.frontier], counts[self.frontier] = LEAF, total.T
        features[self.frontier[slot]], cuts[self.frontier[slot]] = (
            self._tried[best, slot],
            cut,
        )
        return type(self)(self.rules, self.seed, arrays)

    def grown(self, bag: Bag, depths: Sequence[int]) -> Iterator["Sapling"]:
        """Yield a fully grown tree for each limit in the ascending ``depths``. ``bag`` must hold all the tree's rows.

        Sampling does not depend on the depth limit, so each tree resumes from where the previous one stopped.
        """
        tree = self
        node_ids = np.zeros(len(bag.starts), np.intp)
        for depth in depths:
            tree = tree._with_limit(depth)
            while len(tree.frontier):
                tree = tree.split(tree.histogram(bag, node_ids))
                node_ids = tree.routes.step(bag.bins, bag.starts, node_ids)
                active = np.flatnonzero(
                    ((tree.feature == OPEN) | (tree.depth >= depth)).take(node_ids)
                )
                if len(active) < 0.8 * len(node_ids):
                    bag = bag.take(active)
                    node_ids = node_ids.take(active)
            yield tree

    def packed(self) -> list[np.ndarray]:
        """Return the features, cuts, each leaf's index into a table of deduplicated leaf counts, and that table."""
        leaves = self.counts[self.feature < 0]
        _, first, index = np.unique(
            leaves.view(f"V{leaves[0].nbytes}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        table = leaves[first]
        # Downcast if possible: with many classes this table dominates the tree's size, and without fractional
        # weights it holds only small integers.
        if table.max() < 2**32 and (table == np.rint(table)).all():
            table = table.astype(np.min_scalar_type(int(table.max())))
        return [
            self.feature,
            self.cut,
            index.astype(np.min_scalar_type(len(first))),
            table,
        ]

    def _with_limit(self, depth: int) -> "Sapling":
        """Return the tree with a new depth limit, reopening leaves that were stopped only by the previous limit."""
        should_reopen = (
            (self.depth >= self.rules.depth)
            & (self.depth < depth)
            & self._is_mixed(self.counts)
        )
        arrays = [np.where(should_reopen, OPEN, self.feature), *self.arrays[1:]]
        return type(self)(self.rules._replace(depth=depth), self.seed, arrays)

    @staticmethod
    def _purity(counts: np.ndarray) -> np.ndarray:
        """Return weight * (1 - Gini impurity). The second axis of ``counts`` is the class."""
        return np.einsum("tc...,tc...->t...", counts, counts) / np.maximum(
            counts.sum(axis=1), 1e-300
        )

    @staticmethod
    def _is_mixed(counts: np.ndarray) -> np.ndarray:
        return np.count_nonzero(counts, axis=1) > 1


class RegressionTreeBuilder(Sapling):
    """Splits by variance reduction over all features. A node's ``counts`` are its weight and weighted target sum."""

    def __init__(
        self, params: TreeParams, seed: int = 0, arrays: Sequence[np.ndarray] = ()
    ) -> None:
        super().__init__(params, seed, arrays)
        self._tried.sort(axis=0)
        self.means = self.counts[:, 1] / np.maximum(self.counts[:, 0], 1e-300)

    def sums(
        self, bins: np.ndarray, weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Build the frontier's histogram, with total weight and weighted target sum in place of the classes."""
        width = len(self.frontier)
        slots = np.full(len(self.feature), width)
        slots[self.frontier] = np.arange(width)
        cell_offsets = (slots * self.rules.bins).take(self.nodes_of(bins))
        weighted_targets = weights * targets
        hist = np.empty((*self.rules.node_shape, width))
        for column, feature_hist in zip(bins.T, hist):
            cells = cell_offsets + column
            for values, out in zip((weights, weighted_targets), feature_hist):
                out[:] = (
                    np.bincount(cells, values, (width + 1) * self.rules.bins)
                    .reshape(width + 1, -1)[:width]
                    .T
                )
        return hist

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        offsets = np.arange(0, bins.size, bins.shape[1])
        node_ids = np.zeros(len(bins), np.intp)
        for _ in range(self.depth[-1]):
            node_ids = self.routes.step(bins.ravel(), offsets, node_ids)
        return node_ids

    @staticmethod
    def _purity(counts: np.ndarray) -> np.ndarray:
        """Return the reduction in the sum of squared errors from predicting the mean instead of zero."""
        return np.square(counts[:, 1]) / np.maximum(counts[:, 0], 1e-300)

    @staticmethod
    def _is_mixed(counts: np.ndarray) -> np.ndarray:
        return counts[:, 0] > 0
