"""Tests for source mixing: capped targets, hypergeometric splits and consistency of the output with its sources."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm.mixing import (
    SamplingSchedule,
    SourceMixer,
    compute_capped_targets,
    hypergeometric_split,
    permute,
)
from tests.support import get_query_plan

TARGETS = {"hot": 1500.4, "small": 900, None: 130, "blank": 50}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    doc_specs = [("hot", rng.randint(0, 60)) for _ in range(100)] + [
        ("hot", 1500),
        ("small", 200),
        ("small", 170),
    ]
    doc_specs += [(None, 65), ("blank", 0), ("unwanted", 9)]
    rows = [
        (
            doc_id,
            source,
            "".join(
                f"{doc_id}:{word_index}{rng.choice([' ', chr(10), '  '])}"
                for word_index in range(n_words)
            )
            or None,
        )
        for doc_id, (source, n_words) in enumerate(doc_specs)
    ]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return SourceMixer.measure(docs).mix(TARGETS, block_words=16, shard_blocks=25)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }
    assert compute_capped_targets({"a": 10, "b": 20}, {"a": 1, "b": 1}, 1000, 2) == {
        "a": 20,
        "b": 40,
    }
    assert compute_capped_targets({}, {}, 0, 3) == {}


def test_splits_follow_hypergeometric_distribution_at_any_size():
    rng = np.random.default_rng(2)
    counts = np.array([3, 0, 2, 4])
    frequencies = Counter(
        tuple(hypergeometric_split(counts, 4, rng)) for _ in range(8000)
    )
    for split, frequency in frequencies.items():
        assert frequency / 8000 == pytest.approx(
            math.prod(map(math.comb, counts, split)) / math.comb(9, 4), abs=0.015
        )
    large_split = hypergeometric_split(np.array([3 * 10**10, 10**10, 1]), 10**10, rng)
    assert large_split.sum() == 10**10 and large_split[0] == pytest.approx(
        0.75e10, rel=1e-4
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (10, 2000)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or list(permutations[0]) != list(permutations[1])


def test_shards_sample_disjoint_blocks_and_meet_quotas_exactly():
    schedule = SamplingSchedule(
        np.array([10_000, 333, 0, 7]), np.array([4321, 999, 0, 10]), 10, 50, seed=1
    )
    draws = pa.Table.from_batches(
        map(schedule.draws_of, range(schedule.shards))
    ).to_pandas()
    assert draws.groupby("source_index").words.sum().to_dict() == {
        0: 4321,
        1: 999,
        3: 10,
    }
    assert not draws.duplicated(["source_index", "epoch", "block"]).any()
    assert set(draws.groupby("shard").size()) == {48, 49}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in draws.groupby("shard").slot
    )
    assert draws.groupby("shard").source_index.nunique().min() >= 2


def test_mix_matches_source_text_and_target_word_counts(docs, mix):
    original_texts = {row.doc_id: row.text for row in docs.collect()}
    segments = mix.texts().collect()
    words_per_doc = Counter()
    word_counts_by_source = {source: Counter() for source in TARGETS}
    for segment in segments:
        words = [
            f"{segment.doc_id}:{segment.first_word + offset}"
            for offset in range(segment.n_words)
        ]
        assert (
            segment.text.split() == words
            and segment.text in original_texts[segment.doc_id]
        )
        words_per_doc[segment.doc_id] += segment.n_words
        word_counts_by_source[segment.source].update(words)
    assert {
        source: counts.total() for source, counts in word_counts_by_source.items()
    } == {"hot": 1500, "small": 900, None: 130, "blank": 0}
    assert [
        set(word_counts_by_source[source].values()) for source in ("hot", "small", None)
    ] == [{1}, {2, 3}, {2}]
    assert {row.doc_id: row.taken for row in mix.usage().collect()} == {
        doc_id: words_per_doc[doc_id] for doc_id in original_texts
    }

    for shard in {segment.shard for segment in segments}:
        positions = [
            (segment.slot, segment.position)
            for segment in segments
            if segment.shard == shard
        ]
        assert positions == sorted(set(positions))


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(docs, mix, many_slices):
    mixer = SourceMixer.measure(docs.orderBy("text").repartition(5))
    assert list(mixer.sizes) == ["blank", "hot", "small", "unwanted", None]
    assert set(mixer.mix(TARGETS, 16, 25).pieces.collect()) == set(mix.pieces.collect())
    assert set(mixer.mix(TARGETS, 16, 25, seed=7).pieces.collect()) != set(
        mix.pieces.collect()
    )


def test_draws_are_not_broadcast_despite_small_input_table(mix):
    assert re.search(
        r"SortMergeJoin.*\nLeft keys \[2\]: \[source_index#\w+, block#",
        get_query_plan(mix.pieces.select("*")),
    )
