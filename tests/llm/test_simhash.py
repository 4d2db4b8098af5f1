"""Tests comparing SimHash fingerprints, the byte index and connected components with brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm.components import connected_components
from holdfast.llm.simhash import (
    find_close_pairs,
    fingerprint,
    group_fingerprints,
    routes,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_text,
)
from tests.support import column

pytestmark = pytest.mark.usefixtures("many_slices")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_clustered_fingerprints(rng: random.Random, count: int) -> np.ndarray:
    """Generate fingerprints where a third differ only within three bytes and the rest form near-duplicate chains."""
    fingerprints = [rng.getrandbits(18) << 46 | 0xABCDEF for _ in range(count // 3)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.getrandbits(64) if rng.random() < 0.2 else fingerprints[-1] ^ flip_mask
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


def brute_force_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    return set(zip(*np.nonzero(np.triu(hamming_distances <= max_distance, 1))))


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "a b c d", "a a a a a b", LONG_TEXT]
    assert [
        value % 2**64 for value in evaluate_on_texts(spark, fingerprint("text"), texts)
    ] == [*map(plain_fingerprint, texts)]


@pytest.mark.parametrize("corpus_size", [1, 10**6, 10**9, 10**15])
@pytest.mark.parametrize("distance", [0, 3, 6])
def test_routes_cover_all_close_pairs_for_any_corpus_size(corpus_size, distance):
    fingerprints = make_clustered_fingerprints(random.Random(distance), 300)
    pairs = {
        pair
        for route in routes(corpus_size, distance)
        for pair in zip(*find_close_pairs(fingerprints, route, distance))
    }
    assert pairs == brute_force_close_pairs(fingerprints, distance)


@pytest.mark.parametrize("cell_rows", [30, 6], ids=["sliced", "lengthened and sliced"])
def test_groups_are_exact_with_oversized_buckets(spark, cell_rows):
    fingerprints = make_clustered_fingerprints(random.Random(1), 450)
    fingerprints_df = create_local_dataframe(
        spark, enumerate(fingerprints.tolist()), "doc_id bigint, fingerprint bigint"
    )
    component_ids = column(
        group_fingerprints(fingerprints_df, cell_rows=cell_rows),
        "component_id",
        "doc_id",
    )
    assert component_ids == reference_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 3)
    )


def test_connected_components_handles_chain_and_star_graphs_across_tasks(spark):
    nodes = random.Random(2).sample(range(240), 240)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *[(nodes[100], leaf) for leaf in nodes[101:220]],
        (nodes[230], nodes[230]),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, *edges[:9], (None, 1)], "a int, b int"
    )
    roots = dict(connected_components(edges_df, links_per_task=50).collect())
    assert [
        roots.get(node, node) for node in range(240)
    ] == reference_connected_components(240, edges)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(3)
    original = generate_text(rng, 3000)
    unrelated = generate_text(rng, 3000)
    rows = [
        (5, original),
        (2, original.upper()),
        (9, original + " end"),
        (7, unrelated),
        (7, unrelated),
        (3, None),
        (4, ""),
    ]
    rows.append((None, "no id"))
    docs = create_local_dataframe(
        spark,
        [(*row, "theirs") for row in rows],
        "doc_id int, text string, root string",
    )
    deduplicated_rows = remove_near_duplicates(docs).orderBy("doc_id").collect()
    assert deduplicated_rows == [
        (*row, "theirs")
        for row in [(None, "no id"), rows[1], (3, None), (7, unrelated)]
    ]
