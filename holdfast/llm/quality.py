"""A weakly supervised quality classifier that needs no manually labelled data.

Cheap, overlapping labelling functions vote on each document or abstain. Expectation-maximisation estimates each
function's accuracy from their agreement alone (Dawid and Skene, 1979), which turns a document's votes into a
probabilistic label. These labels train a linear model over hashed tokens and word shapes, which generalises to texts
on which all labelling functions abstain.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    lit,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.literals import array_literal
from holdfast.llm.factorization import (
    FEATURES_TYPE,
    FactorizationMachine,
    FMSettings,
    SparseRows,
    fit_factorization_machine,
)
from holdfast.llm.model_store import load_fields, save_fields
from holdfast.llm.tasks import map_texts, readable, share, struct_array
from holdfast.llm.training import bounded_sample, sigmoid
from holdfast.llm.words import TokenizedTexts, byte_view, hashes, split, count_pairs

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
HASH_BUCKETS = 2**17
SETTINGS = FMSettings(shard_rows=4096)
MAX_LABELLING_FUNCTIONS = 12

BAD, ABSTAIN, GOOD = -1, 0, 1


class LabellingFunction(NamedTuple):
    """A threshold rule that votes good if ``signal`` is ``good`` or better, and bad if it is ``bad`` or worse.

    Abstains between the thresholds and on texts with fewer than ``min_tokens`` tokens.
    """

    signal: str
    good: float
    bad: float
    min_tokens: int = 3

    def vote(self, signals: Column) -> Column:
        scaled_signal = (signals[self.signal] - self.good) / (self.bad - self.good)
        abstain_if_short = when(signals["tokens"] < self.min_tokens, ABSTAIN)
        return (
            abstain_if_short.when(scaled_signal <= 0, GOOD)
            .when(scaled_signal >= 1, BAD)
            .otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("letter_share", good=0.9, bad=0.85, min_tokens=20),
    LabellingFunction("symbol_tokens", good=0.1, bad=0.25, min_tokens=8),
    LabellingFunction("plain_tokens", good=0.8, bad=0.6, min_tokens=8),
    LabellingFunction("capital_tokens", good=0.2, bad=0.5),
    LabellingFunction("sentence_ends", good=0.03, bad=0.01, min_tokens=40),
    LabellingFunction("top_token", good=0.2, bad=0.3, min_tokens=30),
    LabellingFunction("echoes", good=0.1, bad=0.3, min_tokens=8),
    LabellingFunction("repeated_phrases", good=0.3, bad=0.6, min_tokens=20),
    LabellingFunction("richness", good=3.5, bad=2.5, min_tokens=30),
    LabellingFunction("token_length", good=10, bad=15),
)

# Word shape pattern for each signal: X is an uppercase letter, x is any other letter and 0 is a digit.
_SHAPE_SIGNALS = {
    "plain_tokens": r"""^["'(]?(X|X?x)(['-]X?x)*["')]?[.,;:!?]?["')]?$""",
    "symbol_tokens": r"[#$%&*<=>@\\^_{|}~]|[!?]{2}",
    "capital_tokens": r"^[^x]*XX",
    "sentence_ends": r"""[Xx0]["')]?[.!?]["')]?$""",
}
_OTHER_SIGNALS = (
    "tokens",
    "letter_share",
    "token_length",
    "top_token",
    "richness",
    "echoes",
    "repeated_phrases",
)
_SIGNALS_TYPE = pa.struct(
    dict.fromkeys([*_SHAPE_SIGNALS, *_OTHER_SIGNALS], pa.float64())
)

_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("x")
_SHAPE_OF_BYTE[[*string.ascii_uppercase.encode()]] = ord("X")
_SHAPE_OF_BYTE[[*string.digits.encode()]] = ord("0")
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def text_signals(text: Column | str) -> Column:
    """Return a struct of the quality signals used by the labelling functions. All are 0 for null or blank text.

    ``tokens`` is the token count, ``token_length`` the mean token length in bytes, ``letter_share`` the fraction of
    those bytes that encode letters, and ``richness`` the distinct token count divided by the square root of the token
    count. The remaining signals are the fractions of tokens that match a word shape, equal the most frequent token,
    repeat the previous token or end a repeated trigram.
    """
    return map_texts(text, _compute_signals, _SIGNALS_TYPE)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model.

    ``accuracies`` has one row per labelling function, holding its accuracy on bad texts and on good texts.
    """

    labellers: Sequence[LabellingFunction]
    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        labellers: Sequence[LabellingFunction],
    ) -> "LabelModel":
        """Maximise the likelihood of the ``counts`` of vote ``patterns``, assuming independent labelling errors.

        EM is initialised by trusting every bad vote, which determines which latent class is the good one. Accuracies
        are smoothed with pseudocounts of two correct votes and one incorrect vote, so that a labelling function that
        always abstains stays better than chance.
        """
        bad_votes = patterns == BAD
        good_votes = patterns == GOOD
        posterior = 0.9 * 0.2 ** bad_votes.sum(axis=1)
        for _ in range(500):
            bad_counts = counts * (1 - posterior)
            good_counts = counts * posterior
            specificity = (bad_counts @ bad_votes + 2) / (
                bad_counts @ (bad_votes | good_votes) + 3
            )
            sensitivity = (good_counts @ good_votes + 2) / (
                good_counts @ (bad_votes | good_votes) + 3
            )
            model = cls(
                labellers,
                (good_counts.sum() + 1) / (counts.sum() + 2),
                np.column_stack([specificity, sensitivity]),
            )
            evidence = model.evidence[np.arange(len(labellers)), patterns - BAD].sum(
                axis=1
            )
            prev_posterior = posterior
            posterior = sigmoid(model.prior_log_odds + evidence)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-7):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratios (good vs. bad) per labelling function for a bad vote, an abstention and a good vote."""
        specificity, sensitivity = self.accuracies.T
        return np.log(
            np.column_stack(
                [
                    (1 - sensitivity) / specificity,
                    np.ones_like(specificity),
                    sensitivity / (1 - specificity),
                ]
            )
        )

    def posterior(self, signals: Column) -> Column:
        """Return the probability that a text is good, given its ``text_signals``."""
        evidence = array_literal(self.evidence.tolist(), "array<double>")
        log_ratios = zip_with(
            _votes(signals, self.labellers),
            evidence,
            lambda vote, weights: weights[vote - BAD],
        )
        return 1 / (
            1
            + exp(
                -aggregate(log_ratios, lit(self.prior_log_odds), lambda acc, x: acc + x)
            )
        )


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    scorer: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_rows: int = MAX_TRAINING_ROWS,
        settings: FMSettings = SETTINGS,
    ) -> "QualityClassifier":
        """Fit the label model on every ``text`` in ``docs``, then train the scorer on its probabilistic labels.

        Only the vote pattern counts are collected to the driver, at most ``3 ** len(labellers)`` rows. The scorer is
        trained on a deduplicated, hash-based sample of at most ``max_rows`` texts. Blank texts are ignored; if no
        texts remain, the scorer always predicts 0.5.
        """
        if len(labellers) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"at most {MAX_LABELLING_FUNCTIONS} labellers can be combined"
            )
        texts_df = docs.select(readable("text").alias("text")).where(
            col("text").rlike(r"\S")
        )
        signals_df = texts_df.select(text_signals("text").alias("signals"))
        pattern_counts = sorted(
            signals_df.groupBy(_votes(col("signals"), labellers)).count().collect()
        )
        patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
            -1, len(labellers)
        )
        counts = np.array([count for _, count in pattern_counts], np.int64)
        label_model = LabelModel.fit(patterns, counts, labellers)

        sample_df = bounded_sample(
            texts_df.withColumn("key", xxhash64("text")), int(counts.sum()), max_rows
        )
        features = map_texts(
            "text", lambda batch: _extract_features(batch).to_arrow(), FEATURES_TYPE
        )
        features_df = sample_df.select(
            "key", features.alias("features"), text_signals("text").alias("signals")
        )
        training_df = features_df.withColumn(
            "label", label_model.posterior(col("signals"))
        )
        return cls(
            label_model,
            fit_factorization_machine(
                training_df, HASH_BUCKETS, replace(settings, rank=0)
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 for null or blank text."""
        shared_scorer = share(SparkSession.active(), self.scorer)

        def predict_batch(texts: pa.Array) -> np.ndarray:
            features = _extract_features(texts)
            return shared_scorer.value.probabilities(features) * (
                np.bincount(features.rows, minlength=len(texts)) > 0
            )

        return map_texts(text, predict_batch, pa.float64())

    def save(self, path: str) -> None:
        save_fields(
            path,
            labellers=[labeller._asdict() for labeller in self.label_model.labellers],
            good_share=self.label_model.good_share,
            accuracies=self.label_model.accuracies.ravel(),
            weights=self.scorer.parameters,
        )

    @classmethod
    def load(cls, path: str) -> "QualityClassifier":
        fields = load_fields(path)
        labellers = tuple(
            LabellingFunction(**labeller) for labeller in fields["labellers"]
        )
        label_model = LabelModel(
            labellers, fields["good_share"], fields["accuracies"].reshape(-1, 2)
        )
        return cls(label_model, FactorizationMachine(fields["weights"], rank=0))


def _votes(signals: Column, labellers: Sequence[LabellingFunction]) -> Column:
    return array(*[labeller.vote(signals) for labeller in labellers])


def _to_word_shapes(vocabulary: pa.Array) -> pa.DictionaryArray:
    """Convert each token to its word shape by mapping letters and digits to X, x and 0.

    Runs of x or 0 are collapsed to one character, and all other runs to at most two.
    """
    data, offsets = byte_view(vocabulary)
    shape_bytes = _SHAPE_OF_BYTE[data]
    is_run_start = np.append(shape_bytes != np.roll(shape_bytes, 1), True)
    is_run_start[offsets] = True
    keep_mask = is_run_start[:-1] | np.roll(is_run_start, 1)[:-1] & (
        shape_bytes != ord("x")
    ) & (shape_bytes != ord("0"))
    shape_offsets = np.append(0, np.cumsum(keep_mask))[offsets].astype(np.int32)
    shapes = pa.StringArray.from_buffers(
        len(vocabulary),
        pa.py_buffer(shape_offsets),
        pa.py_buffer(shape_bytes[keep_mask]),
    )
    return shapes.dictionary_encode()


def _flag_repetitions(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for tokens that repeat the previous token and tokens that end a trigram already seen in the text."""
    token_keys = tokens.owners.astype(np.int64) << 32 | tokens.codes
    padded_keys = np.append([-1, -1], token_keys)
    trigram_hashes = (
        padded_keys[:-2] * _HASH_MULTIPLIER + padded_keys[1:-1]
    ) * _HASH_MULTIPLIER + token_keys
    return token_keys == padded_keys[1:-1], pd.Index(trigram_hashes).duplicated()


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    tokens = split(texts)
    doc_lengths = np.bincount(tokens.owners, minlength=len(texts)).astype(float)

    def average_token_values(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owners, values, len(texts)) / doc_lengths.clip(1)

    doc_indices, token_ids, counts = count_pairs(tokens.owners, tokens.codes)

    def average_vocab_values(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_indices, counts * values[token_ids], len(texts)
        ) / doc_lengths.clip(1)

    shapes = _to_word_shapes(tokens.spellings)
    signals = {}
    for name, pattern in _SHAPE_SIGNALS.items():
        matches = pc.match_substring_regex(shapes.dictionary, pattern).take(
            shapes.indices
        )
        signals[name] = average_vocab_values(matches.to_numpy(zero_copy_only=False))

    data, offsets = byte_view(tokens.spellings)
    cumulative_letters = np.append(
        0, np.cumsum(np.isin(_SHAPE_OF_BYTE, [*b"Xx"])[data])
    )
    token_length = average_vocab_values(np.diff(offsets))
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, doc_indices, counts)
    repeats_previous, repeats_trigram = _flag_repetitions(tokens)
    return struct_array(
        **signals,
        tokens=doc_lengths,
        letter_share=average_vocab_values(np.diff(cumulative_letters[offsets]))
        / token_length.clip(1),
        token_length=token_length,
        top_token=top_counts / doc_lengths.clip(1),
        richness=np.bincount(doc_indices, minlength=len(texts))
        / np.sqrt(doc_lengths.clip(1)),
        echoes=average_token_values(repeats_previous),
        repeated_phrases=average_token_values(repeats_trigram),
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return the square-root relative frequencies of hashed tokens and of word shapes tagged with repetition flags."""
    tokens = split(texts)
    shapes = _to_word_shapes(tokens.spellings)
    shape_hashes = hashes(shapes.dictionary, seed=1)[shapes.indices.to_numpy()]
    repeats_previous, repeats_trigram = _flag_repetitions(tokens)
    feature_hashes = np.append(
        hashes(tokens.spellings)[tokens.codes],
        shape_hashes[tokens.codes] + repeats_previous + 2 * repeats_trigram,
    )
    rows, columns, counts = count_pairs(
        np.tile(tokens.owners, 2), feature_hashes % HASH_BUCKETS
    )
    return SparseRows(
        rows, columns, np.sqrt(counts / np.bincount(tokens.owners)[rows]), len(texts)
    )
