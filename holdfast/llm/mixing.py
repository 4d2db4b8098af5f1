"""Mix sources to target sizes, in shards that each resemble a uniform shuffle of the whole mixture.

Each source's documents are concatenated in a seeded order and split into fixed-length blocks. The source's target
determines its block quota. A binary tree allocates the quotas to output shards: each node splits its blocks between
its children with a multivariate hypergeometric draw, which is equivalent to shuffling all blocks and splitting the
result. Each shard computes its allocation by traversing the tree from the root with an RNG seeded per node, takes that
range of each source's block permutation, and shuffles its blocks locally. As a result, quotas and shard sizes are
exact, blocks are sampled without replacement within an epoch, and any shard can be regenerated independently.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm.tasks import map_texts, concat_ranges, readable, share
from holdfast.llm.words import SPACE, TOKEN, to_byte_strings
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import with_running_totals
from holdfast.session import get_shuffle_partitions
from holdfast.storage.scratch import materialize

Source = str | None

BLOCK_WORDS = 1024
SHARD_BLOCKS = 2048
MAX_SOURCES = 100_000
SEED = 42

_FEISTEL_ROUNDS = 6
_DRAWS_SCHEMA = (
    "shard long, slot long, source_index long, epoch long, block long, words long"
)
_ROW_KEY_COLUMNS = ["doc_id", "digest", "copy"]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the remaining sources. Sources without a positive weight get a target of 0. If all
    weighted sources reach their cap, the targets sum to less than ``total``.
    """
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    rate = math.inf
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        if total * weights[source] <= max_epochs * sizes[source] * remaining_weight:
            rate = total / remaining_weight
            break
        total -= max_epochs * sizes[source]
        remaining_weight -= weights[source]
    targets = {
        source: float(min(max_epochs * sizes[source], rate * weights[source]))
        for source in weighted_sources
    }
    return dict.fromkeys(sizes, 0.0) | targets


class SamplingSchedule(NamedTuple):
    """Parameters for sampling any shard's blocks, including each source's size and target word count."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shards(self) -> int:
        return max(1, -(-int(self.quotas.sum()) // self.shard_blocks))

    def share_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's first draw index and draw count for each source."""
        counts, num_shards = self.quotas, self.shards
        offsets = np.zeros_like(counts)
        total = int(counts.sum())
        low = 0
        high = num_shards
        while high - low > 1:
            middle = (low + high) // 2
            left_size = total * middle // num_shards - total * low // num_shards
            left_counts = hypergeometric_split(
                counts, left_size, np.random.default_rng([self.seed, low, high])
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def draws_of(self, shard: int) -> pa.RecordBatch:
        """Return the shard's sampled blocks.

        A source's partial block comes last in each epoch, and its final draw is truncated to meet its target.
        """
        offsets, counts = self.share_of(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        epoch, draw_index = np.divmod(
            concat_ranges(offsets, counts), self._blocks(size)
        )
        remaining = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - draw_index * self.block_words
        )

        block = draw_index.copy()
        num_full_blocks = size // self.block_words
        is_full = draw_index < num_full_blocks
        keys = _splitmix64(
            _splitmix64((source + self.seed * MAX_SOURCES).astype(np.uint64))
            + epoch.astype(np.uint64)
        )
        block[is_full] = permute(
            draw_index[is_full], num_full_blocks[is_full], keys[is_full]
        )

        slot = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(block)
        )
        columns = [
            np.full(len(block), shard),
            slot,
            source,
            epoch,
            block,
            np.minimum(remaining, self.block_words),
        ]
        return pa.record_batch(
            columns, ["shard", "slot", "source_index", "epoch", "block", "words"]
        )

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


@dataclass(frozen=True)
class Mix:
    """A sampled mixture. ``pieces`` has one row per contiguous document segment in a sampled block."""

    docs: DataFrame
    ledger: DataFrame
    pieces: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
        """
        usage_df = self.pieces.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        joined_df = _with_null_safe_key(self.ledger, _ROW_KEY_COLUMNS).join(
            _with_null_safe_key(usage_df, _ROW_KEY_COLUMNS).select("key", "taken"),
            "key",
            "left",
        )
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def texts(self) -> DataFrame:
        """Return the sampled text, with each shard in a single partition and sorted in read order.

        Each row is a document segment with ``shard``, ``slot`` (block index within the shard), ``position`` (word
        offset within the block), ``epoch``, ``doc_id``, ``source``, ``first_word``, ``n_words`` and ``text``. The
        original whitespace is preserved.
        """
        sort_cols = ["shard", "slot", "position", "epoch"]
        segment_struct = struct(
            *sort_cols,
            "first_word",
            "n_words",
            (col("n_words") == col("size")).alias("whole"),
        )
        # Group segments by document so that a long document is tokenised once rather than once per segment.
        segments_df = self.pieces.groupBy(*_ROW_KEY_COLUMNS).agg(
            collect_list(segment_struct).alias("pieces")
        )
        unique_docs_df = _with_null_safe_key(
            self.docs.withColumn("digest", _document_digest()), _ROW_KEY_COLUMNS[:2]
        ).dropDuplicates(["key"])
        joined_df = unique_docs_df.join(
            _with_null_safe_key(segments_df, _ROW_KEY_COLUMNS[:2])
            .select("key", "pieces")
            .hint("shuffle_hash"),
            "key",
        )

        def with_text(segment: Column) -> Column:
            words = F.slice(
                "words", segment.first_word.cast("int") + 1, segment.n_words.cast("int")
            )
            return segment.withField(
                "text",
                when(segment.whole, col("text")).otherwise(array_join(words, "")),
            )

        padded_tokens = regexp_extract_all("text", lit(f"{SPACE}*{TOKEN}{SPACE}*"), 0)
        tokens_df = joined_df.withColumn(
            "words", explode(array(when(~array_min("pieces.whole"), padded_tokens)))
        )
        exploded_df = tokens_df.select(
            "doc_id", "source", inline(transform("pieces", with_text))
        )
        output_df = exploded_df.select(
            *sort_cols, "doc_id", "source", "first_word", "n_words", "text"
        )
        # Shards are equal in size, so round-robin assignment balances partitions better than hash partitioning.
        num_partitions = min(
            self.shards, get_shuffle_partitions(output_df.sparkSession)
        )
        partitioned_df = output_df.repartitionById(
            num_partitions, (col("shard") % num_partitions).cast("int")
        )
        return partitioned_df.sortWithinPartitions(*sort_cols)


@dataclass(frozen=True)
class SourceMixer:
    """A corpus with precomputed word counts.

    ``sizes`` maps each source to its word count, in code point order with the null source last.
    """

    docs: DataFrame
    ledger: DataFrame
    sizes: dict[Source, int]

    @classmethod
    def measure(cls, docs: DataFrame) -> "SourceMixer":
        """Count the tokens in the ``text`` of each row of ``docs`` and aggregate the counts by ``source``.

        Null is treated as a regular source. Null or blank texts have size 0 and are never sampled. Duplicate rows and
        rows without a ``doc_id`` are all counted. Raises ``ValueError`` if there are more than ``MAX_SOURCES``
        sources; in that case, group the sources and weight the groups instead.
        """
        docs = docs.select(
            "doc_id", col("source").cast("string"), col("text").cast("string")
        )
        word_count = map_texts(
            "text",
            lambda texts: [len(text.split()) for text in to_byte_strings(texts)],
            pa.int64(),
        )
        sizes_df = docs.select(
            "doc_id",
            "source",
            _document_digest().alias("digest"),
            word_count.alias("size"),
        )
        counts_df = sizes_df.groupBy(sizes_df.columns).count()
        metadata_df = materialize(
            counts_df.withColumn("copy", explode(sequence(lit(1), "count"))).drop(
                "count"
            )
        )
        sizes = dict(
            metadata_df.groupBy("source")
            .agg(F.sum("size"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(f"the column source has more than {MAX_SOURCES} values")
        return cls(
            docs,
            metadata_df,
            dict(sorted(sizes.items(), key=lambda entry: (entry[0] is None, entry[0]))),
        )

    def mix(
        self,
        targets: Mapping[Source, float],
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = SEED,
    ) -> Mix:
        """Sample each source to its target, rounded to whole words, in shards of at most ``shard_blocks`` blocks.

        Empty sources and sources without a target are skipped. Within a source, the number of times each word is
        sampled differs by at most one. The result is deterministic for the given rows and seed, regardless of row
        order or partitioning.
        """
        spark = self.docs.sparkSession
        rows = [
            (name, i, size, float(targets.get(name, 0)))
            for i, (name, size) in enumerate(self.sizes.items())
        ]
        sizes = np.array(list(self.sizes.values()), np.int64)
        target_words = np.array(
            [round(target) if size else 0 for _, _, size, target in rows], np.int64
        )
        schedule = SamplingSchedule(
            sizes, target_words, block_words, shard_blocks, seed
        )
        shared_schedule = share(spark, schedule)

        def sample_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(shared_schedule.value.draws_of, batch["id"].to_pylist())

        shards_df = spark.range(
            schedule.shards,
            numPartitions=min(schedule.shards, get_shuffle_partitions(spark)),
        )
        sources_df = create_local_dataframe(
            spark,
            rows,
            "source string, source_index long, source_size long, target double",
        )
        metadata_df = lookup_join(
            _with_null_safe_key(self.ledger, ["source"]),
            _with_null_safe_key(sources_df, ["source"]).drop("source"),
            "key",
        ).drop("key")
        segments_df = _map_blocks_to_documents(
            metadata_df,
            shards_df.mapInArrow(sample_blocks, _DRAWS_SCHEMA),
            block_words,
            seed,
        )
        return Mix(self.docs, metadata_df, segments_df, schedule.shards)


def hypergeometric_split(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of a uniform sample of ``sample_size`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This uses Bernoulli sampling to get approximately the right size,
    then adds or removes uniformly chosen items to make it exact.
    """
    sampled_counts = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    excess = int(sampled_counts.sum()) - sample_size
    eligible_counts = sampled_counts if excess > 0 else counts - sampled_counts
    indices = rng.choice(eligible_counts.sum(), abs(excess), replace=False)
    adjustments = np.bincount(
        np.searchsorted(np.cumsum(eligible_counts), indices, side="right"),
        minlength=len(counts),
    )
    return sampled_counts - np.sign(excess) * adjustments


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising the permutation.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = np.maximum(np.ceil(np.log2(sizes) / 2), 1).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(right + _splitmix64(keys[pending] + round_index)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _document_digest() -> Column:
    return xxhash64(col("source").isNull(), "source", readable("text"))


def _with_null_safe_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``key``, a struct of ``columns`` to use as a null-safe join key."""
    return df.withColumn("key", struct(*columns))


def _map_blocks_to_documents(
    metadata_df: DataFrame, draws_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Compute each document's word range within its source and intersect it with the sampled blocks."""
    sort_key = struct(
        xxhash64(lit(seed), *_ROW_KEY_COLUMNS).alias("draw"), *_ROW_KEY_COLUMNS
    )
    non_empty_df = metadata_df.filter(col("size") > 0).select(
        "source_index", "size", sort_key.alias("order")
    )
    offsets_df = with_running_totals(non_empty_df, ["source_index"], "order", ["size"])
    blocks = expr(
        f"sequence(size_before DIV {block_words}, (size_before + size - 1) DIV {block_words})"
    )
    doc_blocks_df = offsets_df.select(
        "source_index", "order.*", "size", "size_before", explode(blocks).alias("block")
    )

    block_start = col("block") * block_words
    start = greatest("size_before", block_start)
    end = least(col("size_before") + col("size"), block_start + col("words"))
    # Force a sort-merge join: Spark estimates the size of the draws from the input shard IDs and would broadcast them.
    overlaps_df = doc_blocks_df.join(
        draws_df.hint("merge"), ["source_index", "block"]
    ).filter(end > start)
    return overlaps_df.select(
        *[
            "shard",
            "slot",
            (start - block_start).alias("position"),
            "epoch",
            *_ROW_KEY_COLUMNS,
            "size",
        ],
        (start - col("size_before")).alias("first_word"),
        (end - start).alias("n_words"),
    )
