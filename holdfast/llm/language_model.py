"""Text scoring with a log-bilinear neural language model trained on every token of a corpus.

The network predicts *symbols*: each of the most frequent tokens has a dedicated symbol, and all other tokens are hashed
into classes by their first and last bytes. A token's probability within its class comes from its exact corpus count
with add-one smoothing, with one extra count reserved for unknown tokens. Probabilities therefore sum to 1 over the full
vocabulary, which is stored in a table of any size, while the network stays small.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.log_bilinear import Network, NetworkShape
from holdfast.llm.model_store import load_fields, save_fields
from holdfast.llm.tasks import (
    CHUNK_BYTES,
    iter_chunks,
    list_array,
    map_texts,
    readable,
    share,
    struct_array,
)
from holdfast.llm.training import AdaGrad, run_parameter_averaging_pass, deal
from holdfast.llm.words import TokenizedTexts, byte_view, to_byte_strings, split
from holdfast.operators.joins import salted_join
from holdfast.storage.scratch import materialize

# End-of-text token. Texts are lower-cased, so it cannot collide with a real token.
END = "END"

_MAX_HEAD_TOKEN_BYTES = 64
_GROUP_TOKENS = 32
_SCORE_FIELDS = {
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "log_counts": pa.float64(),
    "log_symbols": pa.float64(),
}


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training hyperparameters.

    Counts for up to ``head_tokens`` frequent tokens are broadcast, and the rest are joined. Training is a single pass
    over all tokens, split into sequential ``stages`` that each run parallel shards of about ``shard_tokens`` tokens.
    Shards grow beyond that size if a stage would otherwise exceed ``max_shards``.
    """

    own_symbols: int = 1536
    classes: int = 512
    context: int = 2
    width: int = 16
    head_tokens: int = 2**19
    stages: int = 4
    shard_tokens: int = 500_000
    max_shards: int = 50_000
    batch_tokens: int = 2048
    min_steps: int = 50
    noise_samples: int = 16
    rate: float = 0.15
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens (``head``), sorted by descending ``counts``.

    The first ``own`` tokens have dedicated symbols. ``masses`` holds the smoothed count of each symbol.
    """

    head: pa.Array
    counts: np.ndarray
    own: int
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside ``head``."""
        ranks = np.fromiter(
            map(
                self._ranks.get,
                to_byte_strings(tokens),
                itertools.repeat(len(self.head)),
            ),
            np.int64,
        )
        class_symbols = self.own + _hash_token_classes(
            tokens, len(self.masses) - self.own
        )
        return (
            np.where(ranks < self.own, ranks, class_symbols).astype(np.int16),
            np.append(self.counts, 0)[ranks],
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(to_byte_strings(self.head), itertools.count()))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds every training ``token`` with its ``count``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> "LanguageModel":
        """Train on all lower-cased tokens of each ``text`` in ``docs``, plus one end-of-text token per row.

        Null texts are treated as empty, and rows are not deduplicated. With no rows, all symbols are equally likely.
        """
        if settings.own_symbols + settings.classes > np.iinfo(np.int16).max:
            raise ValueError("the symbols must fit in 15 bits")
        counts = _count_tokens(docs, settings.classes)
        vocabulary, train_tokens, distinct_tokens = _build_vocabulary(counts, settings)
        return cls(
            counts,
            train_tokens,
            distinct_tokens,
            vocabulary,
            _train(docs, vocabulary, train_tokens, settings),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

        ``score`` is the log10 probability of the full text. ``base_score`` is the same under a unigram model with
        add-one smoothing. A null or blank text contains only the end-of-text token.
        """
        broadcast = share(docs.sparkSession, (self.vocabulary, self.network))
        return_type = pa.struct(_SCORE_FIELDS | {"rare": pa.list_(pa.string())})
        stats = map_texts(
            "text", lambda texts: _score_texts(texts, *broadcast.value), return_type
        )
        scored = docs.select("doc_id", stats.alias("figures"))
        scored = materialize(
            scored.select(
                "doc_id", "figures.*", monotonically_increasing_id().alias("row")
            )
        )

        rare_tokens = scored.select("row", posexplode("rare").alias("place", "token"))
        rare_counts = salted_join(
            rare_tokens,
            self.counts.hint("shuffle_hash"),
            ["token"],
            "inner",
            row_key=["row", "place"],
        )
        rare_stats = rare_counts.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return scored.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_symbols")).alias("score"),
        )

    def save(self, path: str) -> None:
        self.counts.write.parquet(f"{path}/counts")
        vocabulary = self.vocabulary
        save_fields(
            f"{path}/network",
            totals=[self.train_tokens, self.distinct_tokens],
            head=vocabulary.head.to_pylist(),
            counts=vocabulary.counts,
            own=vocabulary.own,
            masses=vocabulary.masses,
            shape=list(self.network.shape),
            parameters=self.network.parameters,
        )

    @classmethod
    def load(cls, path: str) -> "LanguageModel":
        fields = load_fields(f"{path}/network")
        vocabulary = Vocabulary(
            pa.array(fields["head"], pa.string()),
            fields["counts"],
            fields["own"],
            fields["masses"],
        )
        network = Network(NetworkShape(*fields["shape"].tolist()), fields["parameters"])
        return cls(
            SparkSession.active().read.parquet(f"{path}/counts"),
            *fields["totals"].tolist(),
            vocabulary,
            network,
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split(pc.binary_join_element_wise(pc.ascii_lower(texts), END, " "))


def _hash_token_classes(tokens: pa.Array, num_classes: int) -> np.ndarray:
    """Hash tokens into classes by first byte and last two bytes, which hint at language, word class and punctuation."""
    content, offsets = byte_view(tokens)
    starts, ends = offsets[:-1], offsets[1:]
    hash_keys = np.zeros(len(tokens), np.int64)
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        hash_keys = hash_keys << 8 | content.take(positions, mode="clip")
    return (hash_keys * 0x9E3779B1 & 0xFFFFFFFF) * num_classes >> 32


def _count_tokens(docs: DataFrame, num_classes: int) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in map(_tokenize, iter_chunks(batch[0], 2 * CHUNK_BYTES)):
                counts = np.bincount(tokens.codes, minlength=len(tokens.spellings))
                columns = {
                    "token": tokens.spellings,
                    "class": _hash_token_classes(tokens.spellings, num_classes),
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(counts > 0)

    partial_counts = docs.select(readable("text")).mapInArrow(
        count_partition_tokens, "token string, class long, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(
            F.max("class").alias("class"), F.sum("count").alias("count")
        )
    )


def _build_vocabulary(
    counts: DataFrame, settings: LanguageModelSettings
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary, the total token count and the distinct token count.

    Head tokens are selected from a histogram of counts to avoid a global sort.
    """
    bucket = when(
        octet_length("token") <= _MAX_HEAD_TOKEN_BYTES, floor(8 * log2("count"))
    ).otherwise(-1)
    histogram = (
        counts.groupBy("class", bucket.alias("level"))
        .agg(count("*"), F.sum("count"))
        .toArrow()
    )
    classes, buckets, distinct_counts, total_counts = (
        column.to_numpy() for column in histogram.columns
    )
    cumulative_distinct = np.cumsum(np.bincount(buckets + 1, distinct_counts)[:0:-1])
    min_bucket = int(np.count_nonzero(cumulative_distinct > settings.head_tokens))
    head = (
        counts.filter(bucket >= min_bucket)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )

    dedicated = head[: settings.own_symbols]
    dedicated_masses = dedicated["count"].to_numpy() + 1
    class_masses = np.ones(settings.classes, np.int64)
    np.add.at(class_masses, classes, total_counts + distinct_counts)
    np.subtract.at(class_masses, dedicated["class"].to_numpy(), dedicated_masses)
    tokens = head["token"].combine_chunks().cast(pa.string())
    vocabulary = Vocabulary(
        tokens,
        head["count"].to_numpy(),
        len(dedicated),
        np.append(dedicated_masses, class_masses),
    )
    return vocabulary, int(total_counts.sum()), int(distinct_counts.sum())


def _train(
    docs: DataFrame,
    vocabulary: Vocabulary,
    train_tokens: int,
    settings: LanguageModelSettings,
) -> Network:
    broadcast = share(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> pa.ListArray:
        tokens = _tokenize(texts)
        return list_array(
            tokens.owners,
            broadcast.value.look_up(tokens.spellings)[0][tokens.codes],
            len(texts),
        )

    symbols = map_texts("text", encode, pa.list_(pa.int16()))
    examples = materialize(
        docs.select(xxhash64("doc_id", "text").alias("key"), symbols.alias("symbols"))
    )
    shape = NetworkShape(len(vocabulary.masses), settings.context, settings.width)
    frequencies = vocabulary.masses / vocabulary.masses.sum()
    parameters = Network.untrained(shape, frequencies, settings.seed).parameters
    num_shards = min(
        train_tokens // (settings.stages * settings.shard_tokens) + 1,
        settings.max_shards,
    )
    for stage in range(settings.stages):
        stage_examples = examples.filter(
            pmod(xxhash64("key"), lit(settings.stages)) == stage
        )
        train_fn = partial(
            _train_shard, shape, frequencies, settings, settings.rate / (1 + stage)
        )
        parameters = run_parameter_averaging_pass(
            deal(stage_examples, num_shards), num_shards, parameters, train_fn
        )
    return Network(shape, parameters)


def _train_shard(
    shape: NetworkShape,
    frequencies: np.ndarray,
    settings: LanguageModelSettings,
    rate: float,
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> int:
    """Train on a shard's tokens with noise-contrastive estimation. Small shards are repeated to reach ``min_steps``."""
    network = Network(shape, parameters)
    optimizer = AdaGrad(parameters, rate, damping=1.0)
    tokens_seen = 0
    log_noise = np.log(settings.noise_samples * frequencies).astype(np.float32)
    num_groups = max(1, settings.batch_tokens // _GROUP_TOKENS)
    for batch in batches:
        rng = np.random.default_rng([settings.seed, abs(batch["key"][0].as_py())])
        symbols = batch["symbols"].flatten().to_numpy().astype(np.int32)
        contexts = shape.contexts(
            symbols, pc.list_parent_indices(batch["symbols"]).to_numpy()
        )
        num_steps = max(
            math.ceil(len(symbols) / (num_groups * _GROUP_TOKENS)),
            0 if tokens_seen else settings.min_steps,
        )
        step_indices = np.resize(
            rng.permutation(len(symbols)), (num_steps, num_groups, _GROUP_TOKENS)
        )
        noise_counts = rng.multinomial(
            num_steps * num_groups * settings.noise_samples, frequencies
        )
        step_noise = rng.permutation(
            np.repeat(np.arange(shape.symbols), noise_counts)
        ).reshape(num_steps, num_groups, -1)
        for indices, noise in zip(step_indices, step_noise):
            minibatch_contexts = contexts.take(indices.ravel(), axis=0)
            optimizer.step(
                network.contrastive_gradient(
                    minibatch_contexts, symbols.take(indices), noise, log_noise
                )
            )
        tokens_seen += len(symbols)
    return tokens_seen


def _score_texts(
    texts: pa.Array, vocabulary: Vocabulary, network: Network
) -> pa.StructArray:
    """Return each text's partial scores from the head vocabulary, and the ``rare`` tokens whose counts need a join."""
    tokens = _tokenize(texts)
    symbols, counts = (
        values[tokens.codes] for values in vocabulary.look_up(tokens.spellings)
    )
    log_probs = network.log_probabilities(
        network.shape.contexts(symbols, tokens.owners), symbols
    ) / math.log(10)
    is_rare = counts == 0
    return struct_array(
        n_tokens=np.bincount(tokens.owners),
        n_known=np.bincount(tokens.owners[~is_rare], minlength=len(texts)),
        log_counts=np.bincount(tokens.owners, np.log10(counts + 1)),
        log_symbols=np.bincount(
            tokens.owners, log_probs - np.log10(vocabulary.masses)[symbols]
        ),
        rare=list_array(
            tokens.owners[is_rare],
            tokens.spellings.take(tokens.codes[is_rare]),
            len(texts),
        ),
    )
