"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are the hashes of its words and of their prefixes, which act as stems. The model weights both individual
terms and pairwise interactions, so it can learn that an insult combined with the name of a group is toxic even though
neither is on its own, which a linear model cannot express.

Model size is bounded by limiting the vocabulary to two sets of terms: *cues*, which are significantly associated with
the toxic label, and the most frequent terms, which provide *context* for the cues to interact with.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.factorization import (
    FEATURES_TYPE,
    FactorizationMachine,
    FMSettings,
    SparseRows,
    fit_factorization_machine,
)
from holdfast.llm.model_store import load_fields, save_fields
from holdfast.llm.tasks import iter_chunks, map_texts, readable, share
from holdfast.llm.training import bounded_sample
from holdfast.llm.words import normalise_words, hashes, split, count_pairs
from holdfast.storage.scratch import materialize

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 200_000
MAX_CUES = 8192
CONTEXT_TERMS = 1024
SETTINGS = FMSettings(rank=8, dropout=0.5)

_STEM_CHARS = 5
# Critical value of the log-likelihood ratio test at p = 0.001.
_MIN_CUE_LLR = 10.83


class TermVocabulary(NamedTuple):
    """Term hashes in feature column order. The first ``cues`` entries are cue terms and the rest are context terms."""

    hashes: np.ndarray
    cues: int

    def features(self, texts: pa.Array) -> SparseRows:
        """Encode texts as sparse feature rows.

        Each cue has the value 1. A text's context terms are scaled to unit L2 norm so that they do not dominate the
        cues in long texts.
        """
        text_indices, codes, term_hashes = _hash_terms(texts)
        columns = pd.Index(self.hashes).get_indexer(term_hashes)[codes]
        rows, columns, _ = count_pairs(
            text_indices[columns >= 0], columns[columns >= 0]
        )
        is_context = columns >= self.cues
        context_sizes = np.bincount(rows[is_context], minlength=len(texts)).clip(1)
        return SparseRows(
            rows,
            columns,
            np.where(is_context, context_sizes[rows] ** -0.5, 1.0),
            len(texts),
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermVocabulary
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        settings: FMSettings = SETTINGS,
        max_cues: int = MAX_CUES,
        context_terms: int = CONTEXT_TERMS,
    ) -> "ToxicityModel":
        """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        At most ``max_rows`` labelled documents are used, sampled by a hash of their ids. Identical texts are
        deduplicated into one example with their mean label, so duplicates cannot dominate training. Other labels and
        null ids are ignored. With no training examples, every score is 0.5.
        """
        examples = _sample_distinct_examples(docs, labels, max_rows)
        vocab = _select_terms(examples, max_cues, context_terms)
        broadcast_vocab = share(docs.sparkSession, vocab)
        features = map_texts(
            "text",
            lambda texts: broadcast_vocab.value.features(texts).to_arrow(),
            FEATURES_TYPE,
        )
        return cls(
            vocab,
            fit_factorization_machine(
                examples.withColumn("features", features), len(vocab.hashes), settings
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null and empty texts are scored as having no terms."""
        broadcast_model = share(SparkSession.active(), (self.terms, self.machine))

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            vocab, model = broadcast_model.value
            return model.probabilities(vocab.features(texts))

        return map_texts(text, predict_probabilities, pa.float64())

    def save(self, path: str) -> None:
        save_fields(
            path,
            **self.terms._asdict(),
            parameters=self.machine.parameters,
            rank=self.machine.rank,
        )

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        saved = load_fields(path)
        return cls(
            TermVocabulary(saved["hashes"], saved["cues"]),
            FactorizationMachine(saved["parameters"], saved["rank"]),
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and dictionary code of every term occurrence, and the hash for each code."""
    words = split(normalise_words(pc.utf8_lower(texts)))
    stems = pc.utf8_slice_codeunits(words.spellings, 0, _STEM_CHARS).dictionary_encode()
    has_stem = (pc.utf8_length(words.spellings).to_numpy() >= _STEM_CHARS)[words.codes]
    stem_codes = stems.indices.to_numpy()[words.codes[has_stem]] + len(words.spellings)
    return (
        np.concatenate([words.owners, words.owners[has_stem]]),
        np.concatenate([words.codes, stem_codes]),
        np.concatenate([hashes(words.spellings), hashes(stems.dictionary, seed=1)]),
    )


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents and deduplicate them by text, returning ``key``, ``label`` and ``text``.

    The bounded sample of ids is broadcast to avoid shuffling the corpus.
    """
    valid_df = labels.select(
        "doc_id", col("toxic").cast("double").alias("label")
    ).where(col("label").isin(0, 1))
    sample_df = bounded_sample(
        valid_df.withColumn("key", xxhash64("doc_id")), valid_df.count(), max_rows
    )
    labelled_df = docs.select("doc_id", readable("text").alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    distinct_df = labelled_df.groupBy("text").agg(avg("label").alias("label"))
    return materialize(distinct_df.withColumn("key", xxhash64("text")))


def _select_terms(
    examples: DataFrame, max_cues: int, context_terms: int
) -> TermVocabulary:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, offset = batch["label"].to_numpy(), 0
            for texts in iter_chunks(batch["text"]):
                rows, codes, term_hashes = _hash_terms(texts)
                rows, codes, _ = count_pairs(rows, codes)
                doc_freq, toxic_freq = (
                    np.bincount(codes, w, len(term_hashes))
                    for w in (None, labels[offset + rows])
                )
                offset += len(texts)
                yield pa.record_batch(
                    {
                        "term": term_hashes,
                        "seen": doc_freq,
                        "toxic": toxic_freq.astype(float),
                    }
                )

    total, total_toxic = examples.agg(F.count("*"), zeroifnull(F.sum("label"))).first()
    partial_counts_df = examples.select("text", "label").mapInArrow(
        count_terms, "term long, seen long, toxic double"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    counts_df = materialize(counts_df.where(col("seen") > 1))

    doc_freq = col("seen")
    toxic_freq = col("toxic")
    alt_loglik = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        total_toxic - toxic_freq, total - doc_freq
    )
    llr = 2 * (alt_loglik - _log_likelihood(lit(total_toxic), lit(total)))
    significant_df = counts_df.where(
        (llr >= _MIN_CUE_LLR) & (toxic_freq * total > doc_freq * total_toxic)
    )
    cues = (
        significant_df.orderBy(llr.desc(), "term")
        .limit(max_cues)
        .toArrow()["term"]
        .to_numpy()
    )
    frequent_terms = (
        counts_df.orderBy(doc_freq.desc(), "term")
        .limit(context_terms)
        .toArrow()["term"]
        .to_numpy()
    )
    return TermVocabulary(
        np.concatenate([cues, np.setdiff1d(frequent_terms, cues)]), len(cues)
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the binomial log-likelihood at the maximum-likelihood rate, ``successes / trials``."""
    return sum(
        zeroifnull(count * log(try_divide(count, trials)))
        for count in (successes, trials - successes)
    )
