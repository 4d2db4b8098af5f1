"""Log-bilinear language model (Mnih and Hinton, 2007) trained with noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific weight matrix. A
symbol's logit is the dot product of its output embedding with the predicted embedding, plus a bias.
"""

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

from holdfast.llm.training import sigmoid, sum_rows_by_group

_INITIAL_SPREAD = 0.1
_TOKENS_AT_ONCE = 2**15
_CONTEXTS_AT_ONCE = 48
_REMEMBERED_CONTEXTS = 4_200_013


class NetworkShape(NamedTuple):
    """Model dimensions: vocabulary size (``symbols``), context length (``context``) and embedding size (``width``).

    The ID equal to ``symbols`` is reserved for padding at the start of a text.
    """

    symbols: int
    context: int
    width: int

    @property
    def matrices(self) -> list[tuple[int, int]]:
        return [
            (self.symbols + 1, self.width),
            (self.context * self.width, self.width),
            (self.symbols, self.width + 1),
        ]

    def contexts(self, symbols: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return each symbol's context window: the preceding symbols from the same text, nearest first."""
        contexts = np.full((len(symbols), self.context), self.symbols, np.int32)
        for lag in range(1, self.context + 1):
            contexts[lag:, lag - 1] = np.where(
                text_ids[lag:] == text_ids[:-lag], symbols[:-lag], self.symbols
            )
        return contexts


class Network:
    """A log-bilinear model whose weight matrices are views into a flat ``parameters`` vector.

    The last column of ``outputs`` is the bias.
    """

    def __init__(self, shape: NetworkShape, parameters: np.ndarray) -> None:
        self.shape, self.parameters = shape, parameters
        parts = np.split(
            parameters, np.cumsum([math.prod(dims) for dims in shape.matrices])
        )
        self.inputs, self.positions, self.outputs = (
            part.reshape(dims) for part, dims in zip(parts, shape.matrices)
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """Initialize a network that predicts the unigram ``frequencies`` regardless of context."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.matrices)), np.float32))
        network.inputs[:] = np.random.default_rng(seed).normal(
            0, _INITIAL_SPREAD, network.inputs.shape
        )
        network.positions[:] = np.tile(np.eye(shape.width), (shape.context, 1))
        network.outputs[:, -1] = np.log(frequencies)
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalized over the full vocabulary."""
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _TOKENS_AT_ONCE):
            batch = slice(start, start + _TOKENS_AT_ONCE)
            logits = np.einsum(
                "ij,ij->i",
                self._predict(contexts[batch]),
                self.outputs.take(targets[batch], axis=0),
            )
            log_probs[batch] = logits - self._log_normalisers(contexts[batch])
        return log_probs

    def contrastive_gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        log_noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive estimation (NCE) loss, which requires no normalization.

        Each row of ``targets`` is a group of examples that share the corresponding row of ``noise`` samples.
        ``log_noise`` is the log of each symbol's expected count in a row of ``noise``.
        """
        dim = self.shape.width
        predicted = self._predict(contexts).reshape(*targets.shape, -1)
        target_emb = self.outputs.take(targets, axis=0)
        noise_emb = self.outputs.take(noise, axis=0)
        target_errors = (
            sigmoid(
                np.einsum("gij,gij->gi", predicted, target_emb) - log_noise[targets]
            )[..., None]
            - 1
        )
        noise_errors = sigmoid(predicted @ noise_emb.mT - log_noise[noise][:, None, :])

        grad_predicted = (
            target_errors * target_emb + noise_errors @ noise_emb
        ).reshape(len(contexts), -1)[:, :dim]
        grad_outputs = np.concatenate(
            [target_errors * predicted, noise_errors.mT @ predicted], axis=1
        ).reshape(-1, dim + 1)
        gradients = [
            sum_rows_by_group(
                contexts.ravel(),
                (grad_predicted @ self.positions.T).reshape(-1, dim),
                len(self.inputs),
            ),
            self._embed(contexts).T @ grad_predicted,
            sum_rows_by_group(
                np.concatenate([targets, noise], axis=1).ravel(),
                grad_outputs,
                len(self.outputs),
            ),
        ]
        return np.concatenate(
            [gradient.ravel() for gradient in gradients], dtype=self.parameters.dtype
        )

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(-1, len(self.positions))

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        """Return the predicted embeddings with a constant 1 appended for the bias term."""
        predicted = np.ones(
            (len(contexts), self.shape.width + 1), self.parameters.dtype
        )
        predicted[:, :-1] = self._embed(contexts) @ self.positions
        return predicted

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        """Fixed-size cache of context keys and log normalizers. Most contexts recur, so this avoids recomputation."""
        cache_size = min(len(self.inputs) ** self.shape.context, _REMEMBERED_CONTEXTS)
        return np.full(cache_size, -1), np.zeros(cache_size, np.float32)

    def _log_normalisers(self, contexts: np.ndarray) -> np.ndarray:
        cached_keys, cached_values = self._memory
        keys = np.ravel_multi_index(contexts.T, [len(self.inputs)] * self.shape.context)
        slots = keys % len(cached_keys)
        values = cached_values[slots]
        cache_misses = np.flatnonzero(cached_keys[slots] != keys)
        new_keys, first_indices, inverse = np.unique(
            keys[cache_misses], return_index=True, return_inverse=True
        )
        new_values = self._log_sums(
            self._predict(contexts[cache_misses[first_indices]])
        )
        values[cache_misses] = new_values[inverse]
        new_slots, indices_to_cache = np.unique(
            new_keys % len(cached_keys), return_index=True
        )
        cached_keys[new_slots], cached_values[new_slots] = (
            new_keys[indices_to_cache],
            new_values[indices_to_cache],
        )
        return values

    def _log_sums(self, predicted: np.ndarray) -> np.ndarray:
        """Compute the log-sum-exp of the logits over the vocabulary, in blocks that fit in the CPU cache."""
        log_sums = np.empty(len(predicted), np.float32)
        outputs = np.ascontiguousarray(self.outputs.T)
        ones = np.ones(self.shape.symbols, predicted.dtype)
        for start in range(0, len(predicted), _CONTEXTS_AT_ONCE):
            logits = predicted[start : start + _CONTEXTS_AT_ONCE] @ outputs
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            log_sums[start : start + _CONTEXTS_AT_ONCE] = max_logits + np.log(
                np.exp(logits, out=logits) @ ones
            )
        return log_sums
