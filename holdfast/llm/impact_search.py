"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Each dimension is a term whose postings are grouped into segments of equal quantised impact. A query processes the
segments of all terms in descending order of absolute score contribution. It terminates early once score bounds leave
only a few top-k candidates, which are then rescored exactly. See Anh and Moffat, "Pruned Query Evaluation Using
Pre-Computed Impacts" (2006).

The index is a table with one row per bounded-size shard. Queries are batched into bounded-size blocks and run against
the shards in waves of increasing size. Each query uses its k-th best hit so far as a threshold (``bar``): a shard can
stop once it has determined which vectors can meet the threshold, and returns only those. The number of shuffled hits
therefore grows with the number of waves, which is logarithmic in the index size, rather than with the number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.tasks import concat_ranges
from holdfast.storage.scratch import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
IMPACT_LEVELS = 64
WAVE_GROWTH = 8

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_INT64_LIMITS = np.iinfo(np.int64)
# Fractions of a query's postings after which to check for early termination.
_SEARCH_FRACTIONS = np.array([0.1, 0.3, 0.5, 0.65, 0.8, 1.0])
# Rescoring this fraction of a shard costs about as much as scanning to the next early-termination check.
_RESCORE_FRACTION = 1 / 8
_ROUNDING_TOLERANCE = 1e-12


class Shard(NamedTuple):
    """Vectors sorted by ascending ``ids``, and their segments, each with a term, a value range and postings."""

    ids: np.ndarray
    components: np.ndarray
    terms: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, levels: int = IMPACT_LEVELS
    ) -> "Shard":
        rows, terms = np.nonzero(vectors)
        values = vectors[rows, terms]
        impacts = np.floor(
            values / np.abs(values, dtype=float).max(initial=1) * levels
        ).astype(np.int64)
        segment_keys = terms * (2 * levels + 1) + impacts
        order = np.argsort(segment_keys, kind="stable")
        _, starts, sizes = np.unique(
            segment_keys[order], return_index=True, return_counts=True
        )
        lows, highs = (
            ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        return cls(
            ids, vectors.ravel(), terms[order][starts], lows, highs, sizes, rows[order]
        )


class TopKThreshold(NamedTuple):
    """The lowest-ranked hit that can still enter the top k. The default accepts every hit."""

    score: int = _INT64_LIMITS.min
    vec_id: int = _INT64_LIMITS.max

    def admits(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (scores > self.score) | (scores == self.score) & (ids <= self.vec_id)


class ShardSearcher:
    """Runs top-k queries against a single shard."""

    def __init__(self, shard: Shard) -> None:
        self.shard = shard
        self.vectors = shard.components.reshape(
            len(shard.ids), len(shard.components) // len(shard.ids)
        )
        self._starts = np.cumsum(shard.sizes) - shard.sizes
        self._term_counts = np.count_nonzero(self.vectors, axis=1)
        self._largest = np.abs(self.vectors, dtype=float).max(axis=0)

    def top(
        self,
        query: np.ndarray,
        k: int,
        excluded: int | None = None,
        bar: TopKThreshold = TopKThreshold(),
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return (ids, scores, postings read) for the top ``k`` vectors that meet ``bar``, skipping ``excluded``."""
        candidates, postings_read = self._possible_members(
            query, k + (excluded is not None), bar.score
        )
        ids = self.shard.ids[candidates]
        scores = self._exact_scores(candidates, query)
        eligible = np.flatnonzero((ids != excluded) & bar.admits(scores, ids))
        top_k = eligible[np.argsort(~scores[eligible], kind="stable")[:k]]
        return ids[top_k], scores[top_k], postings_read

    def _possible_members(
        self, query: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, int]:
        shard = self.shard
        num_vectors = len(self.shard.ids)
        if num_vectors <= k:
            return np.arange(num_vectors), 0
        weights = query[shard.terms].astype(float)
        gains = np.maximum(weights * shard.lows, weights * shard.highs)
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        ends = np.cumsum(shard.sizes[order])
        stops = np.searchsorted(
            ends, _SEARCH_FRACTIONS * ends.max(initial=0), side="right"
        )

        partial_bounds = np.full(num_vectors, _ROUNDING_TOLERANCE * self._reach(query))
        unseen_terms = self._term_counts.copy()
        start = 0
        postings_read = 0
        for stop in stops:
            segments = order[start:stop]
            remaining = order[stop:]
            start = stop
            rows = shard.postings[
                concat_ranges(self._starts[segments], shard.sizes[segments])
            ]
            partial_bounds += np.bincount(
                rows, np.repeat(gains[segments], shard.sizes[segments]), num_vectors
            )
            unseen_terms -= np.bincount(rows, minlength=num_vectors)
            postings_read += len(rows)

            # Each term contributes at most once per vector, so only its unseen terms can still raise its score.
            remaining_gains = np.zeros(len(query))
            np.maximum.at(remaining_gains, shard.terms[remaining], gains[remaining])
            bounds = partial_bounds + np.minimum(
                remaining_gains.sum(), unseen_terms * remaining_gains.max(initial=0)
            )
            threshold = (
                self._exact_scores(np.argpartition(partial_bounds, -k)[-k:], query)
                .min()
                .clip(threshold)
            )
            candidates = np.flatnonzero(
                np.maximum(bounds, _INT64_LIMITS.min) >= threshold
            )
            if len(candidates) <= k + _RESCORE_FRACTION * num_vectors:
                break
        return candidates, postings_read

    def _reach(self, query: np.ndarray) -> float:
        return np.abs(query, dtype=float) @ self._largest

    def _exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self._reach(query) < _INT64_LIMITS.max / 2:
            return self.vectors[rows] @ query
        unclipped_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return np.clip(unclipped_scores, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(
            np.int64
        )


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded impact index. To reuse it, write ``shards`` to Parquet and construct an index from the loaded table."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = SHARD_ROWS,
        levels: int = IMPACT_LEVELS,
    ) -> "ImpactIndex":
        """Build an index from a DataFrame with ``vec_id`` and an integer array column ``vector``.

        Rows with a null id, vector or component are dropped. Duplicate ids keep the smallest vector.
        Vectors may differ in length; shorter ones are zero-padded.
        """

        def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            shard = Shard.of(
                rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), levels
            )
            return pa.table(
                {"shard": [key[0].as_py()]}
                | {name: [array] for name, array in shard._asdict().items()}
            )

        partitioned, _ = _hash_partition_vectors(vectors, shard_rows, "shard")
        schema = ", ".join(
            ["shard long", *[f"{name} array<long>" for name in Shard._fields]]
        )
        return cls(
            materialize(partitioned.groupBy("shard").applyInArrow(build_shard, schema))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_own: bool = False,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` follows the same input rules as ``build``. Ties go to the smaller id, and scores are clamped to the
        range of a long. ``exclude_own`` skips the vector with the query's id. An empty index or query set returns
        no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_shard(shard_table: pa.Table, block: pa.Table) -> pa.Table:
            columns = zip(
                *_search_query_block(shard_table, block, k, exclude_own),
                [np.empty(0, np.int64)] * 3,
            )
            return pa.table(
                [np.concatenate(parts) for parts in columns],
                ["query_id", "vec_id", "score"],
            )

        (last_shard,) = self.shards.agg(zeroifnull(F.max("shard"))).first()
        blocks, num_blocks = _hash_partition_vectors(queries, block_rows, "block")

        def search_wave(wave: range, queries_with_thresholds: DataFrame) -> DataFrame:
            shards = self.shards.filter(col("shard").between(wave[0], wave[-1]))
            shard_groups = shards.withColumn(
                "block", _explode_range(range(num_blocks))
            ).groupBy("shard", "block")
            query_groups = queries_with_thresholds.withColumn(
                "shard", _explode_range(wave)
            ).groupBy("shard", "block")
            return shard_groups.cogroup(query_groups).applyInArrow(
                search_shard, _HITS_SCHEMA
            )

        first_wave, *remaining_waves = _iter_shard_waves(last_shard + 1)
        top_k = _select_top_k(
            search_wave(
                first_wave, blocks.withColumn("bar", lit(None).cast("array<long>"))
            ),
            k,
        )
        for wave in remaining_waves:
            top_k = materialize(top_k)
            thresholds = (
                top_k.filter(col("rank") == k)
                .select("query_id", F.array("score", "vec_id"))
                .toDF("vec_id", "bar")
            )
            top_k = _select_top_k(
                top_k.drop("rank").unionByName(
                    search_wave(wave, blocks.join(thresholds, "vec_id", "left"))
                ),
                k,
            )
        return top_k


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component x, or null where x is null, NaN or infinite."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    """Yield ranges of shard ids, each growing the total number of shards searched by a factor of ``WAVE_GROWTH``."""
    start, stop = 0, WAVE_GROWTH
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * WAVE_GROWTH


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]).cast("long"), lit(numbers[-1])))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _hash_partition_vectors(
    vectors: DataFrame, rows_per_bucket: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Hash valid, deduplicated vectors into buckets of about ``rows_per_bucket`` rows.

    Returns the vectors with their bucket id in ``bucket_col``, and the number of buckets.
    """
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    valid = typed.filter(~exists("vector", isnull))
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_buckets = max(1, math.ceil(deduplicated.count() / rows_per_bucket))
    return (
        deduplicated.withColumn(bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets))),
        num_buckets,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix with at least ``min_width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_query_block(
    shard_table: pa.Table, block: pa.Table, k: int, exclude_own: bool
) -> Iterator[list[np.ndarray]]:
    if not shard_table.num_rows or not block.num_rows:
        return
    searcher = ShardSearcher(
        Shard(*[shard_table[name][0].values.to_numpy() for name in Shard._fields])
    )
    width = searcher.vectors.shape[1]
    queries = _to_padded_matrix(block["vector"], width)[:, :width]
    for query_id, query, threshold in zip(
        block["vec_id"].to_pylist(), queries, block["bar"].to_pylist()
    ):
        ids, scores, _ = searcher.top(
            query, k, query_id if exclude_own else None, TopKThreshold(*threshold or ())
        )
        yield [np.full(len(ids), query_id), ids, scores]
