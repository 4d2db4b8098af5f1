"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints that differ in at most d bits have at least 8 - d of their eight bytes in common. The index
holds a posting list for each position and byte value. Pairs that co-occur in at least 8 - d posting lists become
candidates, and their Hamming distance is then verified. There are no false negatives.

The index can be partitioned because such a pair matches in t of the first d + t positions. Each fingerprint is
replicated for every *route*, a bit mask selecting t of those positions, and its masked bytes are hashed to a bucket
(the ``cell`` column). t grows with the corpus to keep buckets small. Heavily skewed buckets are repartitioned by
extending their route by one position, up to all 8 - d. A bucket that is still too large is split into slices, and each
pair of slices is compared in a separate task.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from holdfast.functions.literals import array_literal, map_literal
from holdfast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from holdfast.llm.tasks import map_texts, concat_ranges
from holdfast.llm.words import to_byte_strings
from holdfast.operators.joins import lookup_join, salted_join
from holdfast.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_ROWS = 512

_BYTES = 8
# Up to this many slices, slicing replicates a fingerprint fewer times than extending the route might.
_FEW_SLICES = 4
_HASH_BATCH_SIZE = 2**15


def fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED
) -> Column:
    """Compute the SimHash of a text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are n-grams of lower-cased tokens, including duplicates; a text with fewer than ``shingle_words`` tokens
    is a single shingle. Tied bits resolve to 0. Null and blank texts have the fingerprint 0.
    """

    def compute_simhash(content: bytes) -> int:
        tokens = content.lower().split()
        shifted = [
            itertools.islice(tokens, offset, None)
            for offset in range(min(shingle_words, len(tokens)))
        ]
        digests = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(seed)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while block := b"".join(itertools.islice(digests, _HASH_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(block, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(block) // _BYTES
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    return map_texts(
        text,
        lambda texts: [compute_simhash(content) for content in to_byte_strings(texts)],
        pa.int64(),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group, for each row of ``docs``.

    Groups are connected components, so matches are transitive. Null and blank texts have the fingerprint 0 and match
    like any other. Duplicate rows get identical results. Rows with a null id are matched too; ``component_id`` is null
    if all ids in the group are null.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints_df, max_distance, cell_rows)


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, unchanged. All rows with a null id are kept.

    Rows that share an id count as duplicates of one document: an arbitrary one is kept if that id is the smallest in
    a group.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids_df = (
        groups_df.filter(col("doc_id") == col("component_id"))
        .select("doc_id")
        .distinct()
    )
    deduplicated_df = docs.dropDuplicates(["doc_id"]).join(
        canonical_ids_df.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated_df)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before indexing.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"only distances from 0 to {_BYTES - 1} guarantee a shared byte"
        )
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        _build_edges(distinct_df.select("fingerprint"), max_distance, cell_rows)
    )
    joined_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = materialize(
        joined_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    ids_df = members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup_df = salted_join(
        members_df, ids_df, ["root"], row_key=["fingerprint"]
    ).select("fingerprint", "component_id")
    return salted_join(df, lookup_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def routes(count: int, max_distance: int, cell_rows: int = CELL_ROWS) -> list[int]:
    """Return byte-position masks that partition ``count`` fingerprints into posting lists of ``cell_rows`` or fewer."""
    num_positions = min(
        max(1, math.ceil(math.log(max(count, 1) / cell_rows, 256))),
        _BYTES - max_distance,
    )
    combinations = itertools.combinations(
        range(max_distance + num_positions), num_positions
    )
    return [sum(map(_byte_mask, positions)) for positions in combinations]


def _extend_route(route: int, max_distance: int) -> list[int]:
    """Return one extended route for each byte position where a near-duplicate pair could next match.

    The result is empty if the route already covers 8 - d positions.
    """
    used = [position for position in range(_BYTES) if route & _byte_mask(position)]
    last = max_distance + len(used)
    return (
        [route | _byte_mask(position) for position in range(used[-1] + 1, last + 1)]
        if last < _BYTES
        else []
    )


def _byte_mask(position: int) -> int:
    return int.from_bytes((0xFF << 8 * position).to_bytes(_BYTES), signed=True)


def _build_edges(
    distinct_df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Build edges with the same connected components as the near-duplicate pairs, without emitting every pair."""
    row_count = max(distinct_df.count(), 1)
    masks = routes(row_count, max_distance, cell_rows)
    postings_df = distinct_df.withColumn(
        "route", explode(array_literal(masks, "bigint"))
    )
    final_dfs = []
    while row_count:
        bucket_key = col("fingerprint").bitwiseAND(col("route"))
        bucketed_df = postings_df.withColumn(
            "cell", pmod(xxhash64(bucket_key), lit(row_count // cell_rows + 1))
        )
        sizes_df = bucketed_df.groupBy("route", "cell").agg(
            ceil(F.count("*") / (2 * cell_rows)).alias("slices")
        )
        skewed_df = materialize(sizes_df.filter(col("slices") > 1))
        sized_df = lookup_join(
            bucketed_df, skewed_df, ["route", "cell"], row_key=["fingerprint"]
        ).fillna(1, "slices")

        extended_routes = {mask: _extend_route(mask, max_distance) for mask in masks}
        masks = list(itertools.chain(*extended_routes.values()))
        needs_split = (col("slices") > _FEW_SLICES) & bool(masks)
        final_dfs.append(sized_df.filter(~needs_split))
        slices_by_route = (
            skewed_df.filter(needs_split).groupBy("route").sum("slices").collect()
        )
        if (
            row_count := 2
            * cell_rows
            * max([slices for _, slices in slices_by_route], default=0)
        ):
            next_route = explode(
                map_literal(extended_routes, "bigint", "array<bigint>")[col("route")]
            )
            postings_df = materialize(
                sized_df.filter(needs_split).select(
                    "fingerprint", next_route.alias("route")
                )
            )
    return reduce(
        DataFrame.union, [_build_edges_in_cells(df, max_distance) for df in final_dfs]
    )


def _build_edges_in_cells(postings_df: DataFrame, max_distance: int) -> DataFrame:
    """Find the edges within each bucket, or each pair of its ``slices``, in a task of bounded size."""
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    paired_df = postings_df.withColumn(
        "partner", explode(sequence(lit(0), col("slices") - 1))
    )
    keys = [
        "route",
        "cell",
        least(slice_id, "partner").alias("low"),
        greatest(slice_id, "partner").alias("high"),
    ]

    def find_edges(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy()
        left, right = find_close_pairs(fingerprints, key[0].as_py(), max_distance)
        return pa.table(
            list(compute_star_edges(fingerprints[left], fingerprints[right])),
            ["node", "root"],
        )

    return (
        paired_df.select(*keys, "fingerprint")
        .groupBy("route", "cell", "low", "high")
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


def find_close_pairs(
    fingerprints: np.ndarray, route: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints that match on the bytes of ``route`` and are within ``max_distance`` bits."""
    count = len(fingerprints)
    next_indices = np.arange(1, count + 1)
    remaining_masks = [
        mask for mask in map(_byte_mask, range(_BYTES)) if not mask & route
    ]
    min_matches = len(remaining_masks) - max_distance
    # If the route alone covers the required number of matching bytes, its own posting lists supply the candidates.
    posting_masks = (
        [route | mask for mask in remaining_masks] if min_matches > 0 else [route]
    )

    match_counts = np.zeros(count * count, np.uint8)
    for mask in posting_masks:
        postings = np.argsort(fingerprints & mask, kind="stable")
        sorted_keys = fingerprints[postings] & mask
        pair_counts = (
            np.searchsorted(sorted_keys, sorted_keys, side="right") - next_indices
        )
        match_counts[
            np.repeat(postings * count, pair_counts)
            + postings[concat_ranges(next_indices, pair_counts)]
        ] += 1

    left, right = np.divmod(np.flatnonzero(match_counts >= max(min_matches, 1)), count)
    is_close = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_close], right[is_close]
