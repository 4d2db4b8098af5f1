"""Tests comparing the impact-ordered index with brute-force top-k search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm.impact_search import (
    WAVE_GROWTH,
    TopKThreshold,
    ImpactIndex,
    Shard,
    ShardSearcher,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: np.ndarray, query: np.ndarray, k: int, excluded: int | None = None
) -> list[tuple[int, int]]:
    scores = np.clip(vectors.astype(object) @ query.astype(object), -(2**63), 2**63 - 1)
    hits = [
        (vec_id, score) for vec_id, score in enumerate(scores) if vec_id != excluded
    ]
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.data(),
    st.sampled_from([2, 1000, 2**40]),
    st.integers(1, 5),
    st.sampled_from([1, 4, 64]),
)
def test_shard_search_is_exact_across_signs_ties_magnitudes_and_quantisation(
    data, max_magnitude, k, levels
):
    shape = data.draw(st.tuples(st.integers(1, 60), st.integers(1, 6)))
    vectors = data.draw(
        arrays(np.int64, shape, elements=st.integers(-max_magnitude, max_magnitude))
    )
    ids, scores, _ = ShardSearcher(
        Shard.of(np.arange(len(vectors)), vectors, levels)
    ).top(vectors[0], k, excluded=0)
    assert list(zip(ids, scores)) == brute_force_top_k(
        vectors, vectors[0], k, excluded=0
    )


@pytest.mark.parametrize(
    ("power", "share_read"),
    [(1, 0.7), (5, 0.2)],
    ids=["even impacts", "skewed impacts"],
)
def test_early_termination_skips_postings_without_losing_hits(power, share_read):
    vectors = (np.random.default_rng(1).normal(size=(4000, 48)) ** power * 100).astype(
        np.int64
    )
    searcher = ShardSearcher(Shard.of(np.arange(len(vectors)), vectors))
    read_counts = []
    for query in vectors[:20]:
        ids, scores, postings_read = searcher.top(query, 10)
        assert list(zip(ids, scores)) == brute_force_top_k(vectors, query, 10)
        read_counts.append(postings_read)
    assert np.mean(read_counts) < share_read * np.count_nonzero(vectors)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.data(), st.sampled_from([2, 1000, 2**40]), st.integers(1, 5))
def test_search_returns_exactly_the_hits_ranked_at_or_above_threshold(
    data, max_magnitude, k
):
    vectors = data.draw(
        arrays(np.int64, (40, 4), elements=st.integers(-max_magnitude, max_magnitude))
    )
    ranking = brute_force_top_k(vectors, vectors[0], data.draw(st.integers(1, 8)))
    threshold = TopKThreshold(score=ranking[-1][1], vec_id=ranking[-1][0])
    ids, scores, _ = ShardSearcher(Shard.of(np.arange(len(vectors)), vectors)).top(
        vectors[0], k, bar=threshold
    )
    assert list(zip(ids, scores)) == ranking[:k]


def test_unreachable_threshold_terminates_search_early():
    vectors = np.random.default_rng(3).integers(-100, 100, (4000, 48))
    searcher = ShardSearcher(Shard.of(np.arange(len(vectors)), vectors))
    _, scores, postings_read = searcher.top(vectors[0], 10)
    ids, _, postings_read_with_threshold = searcher.top(
        vectors[0], 10, bar=TopKThreshold(2 * scores[0])
    )
    assert len(ids) == 0
    assert postings_read_with_threshold < postings_read / 2


def test_threshold_propagation_across_three_waves_is_exact_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(4).integers(-2, 3, (3 * WAVE_GROWTH**2, 3))
    vectors[::3] = 2
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    # The first wave has fewer than 25 vectors, so only the last wave is searched with a threshold.
    hits_df = ImpactIndex.build(vectors_df, shard_rows=2).search(
        vectors_df.filter("vec_id < 12"), 25, exclude_own=True
    )
    assert sorted(hits_df.collect()) == [
        (query_id, rank, *hit)
        for query_id in range(12)
        for rank, hit in enumerate(
            brute_force_top_k(vectors, vectors[query_id], 25, query_id), start=1
        )
    ]


def test_saved_sharded_index_handles_multiple_query_blocks_and_duplicate_vectors(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).integers(-50, 50, (600, 8))
    vectors[::3] = 60
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    ImpactIndex.build(vectors_df, shard_rows=100).shards.write.parquet(
        str(tmp_path / "index")
    )
    index = ImpactIndex(spark.read.parquet(str(tmp_path / "index")))
    hits_df = index.search(
        vectors_df.filter("vec_id < 40"), 7, exclude_own=True, block_rows=15
    ).orderBy("query_id", "rank")
    assert hits_df.collect() == [
        (query_id, rank, *hit)
        for query_id in range(40)
        for rank, hit in enumerate(
            brute_force_top_k(vectors, vectors[query_id], 7, query_id), start=1
        )
    ]


def test_index_pads_short_vectors_deduplicates_ids_and_drops_nulls(spark):
    rows = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [5]),
        (2, [9]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7]),
    ]
    queries = create_local_dataframe(spark, [(1, [1, 1, 1, 1])], VECTOR_SCHEMA)
    hits_df = ImpactIndex.build(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), shard_rows=1
    ).search(queries, 10)
    assert sorted(hits_df.collect()) == [(1, 1, 1, 6), (1, 2, 2, 5), (1, 3, 3, 0)]
