"""A small convolutional text classifier in NumPy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
word embeddings, filters of several widths, max-over-time pooling, and a logistic output. Like
Kim's two-channel variant, it has a static channel alongside the learned ones. Here that channel is
each word's log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), which lets the
filters detect a few discriminative words in a long text with little training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pandas as pd

from lintel.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges

_EVIDENCE_PRIOR = 4.0
_BLOCK_WORDS = 1 << 14


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters. Words in fewer than ``min_texts`` texts are unknown."""

    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 4
    min_texts: int = 2
    steps: int = 500
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.2
    weight_decay: float = 0.001
    seed: int = 0


@dataclass
class ConvNet:
    """Text classifier that takes one row of hash buckets per word, plus the offset of each text.

    A word's embedding concatenates the embeddings of its buckets. Only buckets seen in training
    are stored: ``buckets[i]`` maps to row ``i + 1`` of ``embeddings``, and unknown buckets map to
    the all-zero row 0. ``filters`` is indexed by filter, window position, word bucket and
    embedding dimension; each filter is zero-padded beyond its own width.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def probabilities(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's positive-class probability. Empty texts count as one unknown word."""
        pooled, _ = self._pool(*self._padded(self._rows(words), offsets))
        return _sigmoid(self._activate(pooled) @ self.weights + self.intercept)

    @classmethod
    def fit(
        cls,
        words: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        training: Training,
    ) -> "ConvNet":
        """Minimize the log loss, using Adam for the layers and plain SGD for the embeddings."""
        rng = np.random.default_rng(training.seed)
        buckets, log_odds = _word_log_odds(words, offsets, labels, training.min_texts)
        widths = np.repeat(training.widths, training.filters_per_width)
        filter_mask = np.zeros((len(widths), widths.max(), words.shape[1], 1))
        filter_mask[np.arange(widths.max()) < widths[:, None]] = 1
        model = cls._untrained(buckets, filter_mask, labels, training, rng)
        rows = model._rows(words)
        lengths = np.diff(offsets)
        optimizer = _Adam([model.filters, model.biases, model.weights, model.intercept])
        for step in range(training.steps if 0 < labels.sum() < len(labels) else 0):
            batch = rng.choice(
                len(labels), min(training.batch_texts, len(labels)), False
            )
            inputs = rows[
                concat_ranges(offsets[batch], lengths[batch])
            ], lengths_to_offsets(lengths[batch])
            layer_grads, embedding_rows, embedding_grads = model.gradients(
                *inputs, labels[batch], log_odds
            )
            layer_grads[0] = (
                layer_grads[0] * filter_mask + training.weight_decay * model.filters
            )
            lr_decay = 1 - step / training.steps
            optimizer.step(layer_grads, training.learning_rate * lr_decay)
            np.subtract.at(
                model.embeddings,
                embedding_rows,
                training.embedding_rate * embedding_grads,
            )
            model.embeddings[0] = 0
        model.embeddings[:, 0] = log_odds[2]
        return model

    def gradients(
        self,
        rows: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean loss's four layer gradients, the embedding rows used and their gradients.

        The static channel is read from ``log_odds[label]``, which excludes the text itself.
        """
        rows, starts = self._padded(rows, offsets)
        static_channel = log_odds[
            np.append(labels, 0)[
                offsets_to_run_ids(np.append(starts, len(rows))), None
            ],
            rows,
        ]
        pooled, max_positions = self._pool(rows, starts, static_channel)
        hidden = self._activate(pooled)
        logit_grads = (_sigmoid(hidden @ self.weights + self.intercept) - labels) / len(
            labels
        )
        pooled_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        windows = max_positions[:, :, None] + np.arange(self.filters.shape[1])
        inputs = self.embeddings[rows[windows]]
        inputs[..., 0] = static_channel[windows]
        layer_grads = [
            np.einsum("tf,tf...->f...", pooled_grads, inputs),
            pooled_grads.sum(0),
            logit_grads @ hidden,
        ]
        return (
            [*layer_grads, logit_grads.sum()],
            rows[windows],
            pooled_grads[..., None, None, None] * self.filters,
        )

    @classmethod
    def _untrained(
        cls,
        buckets: pd.Index,
        filter_mask: np.ndarray,
        labels: np.ndarray,
        training: Training,
        rng: np.random.Generator,
    ) -> "ConvNet":
        embeddings = rng.normal(0, 0.1, (len(buckets) + 1, training.dimensions))
        embeddings[0] = 0
        filters = rng.normal(0, 0.1, (*filter_mask.shape[:-1], training.dimensions))
        # Initialize every other filter to average the log odds, with a random activation threshold.
        is_averaging = np.arange(len(filters)) % 2 == 0
        filters[is_averaging, ..., :1] += 1 / filter_mask[is_averaging].sum(
            (1, 2), keepdims=True
        )
        return cls(
            buckets,
            embeddings.astype(np.float32),
            (filters * filter_mask).astype(np.float32),
            -rng.uniform(0, 3, len(filters)) * is_averaging,
            np.zeros(len(filters)),
            np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)]),
        )

    def _rows(self, words: np.ndarray) -> np.ndarray:
        rows = np.empty(words.shape, np.int32)
        for start in range(0, len(words), _BLOCK_WORDS):
            block = slice(start, start + _BLOCK_WORDS)
            rows[block].flat = self.buckets.get_indexer(words[block].ravel()) + 1
        return rows

    def _padded(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with unknown words; return the padded rows and per-text window offsets."""
        padding = max(self.filters.shape[1] - 1, 1)
        padded = np.insert(rows, np.repeat(offsets, padding), 0, axis=0)
        return padded, offsets + padding * np.arange(len(offsets))

    def _pool(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        static_channel: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool each text. With ``static_channel`` (training), track the argmax."""
        n_filters, width = self.filters.shape[:2]
        pooled = np.full((len(starts) - 1, n_filters), -np.inf, np.float32)
        max_positions = np.zeros(pooled.shape, np.int64)
        for start in range(0, starts[-1], _BLOCK_WORDS):
            size = min(_BLOCK_WORDS, starts[-1] - start)
            block = slice(start, start + size + width - 1)
            vectors = self.embeddings.take(rows[block], axis=0)
            if static_channel is not None:
                vectors[..., 0] = static_channel[block]
            windows = np.hstack(
                [vectors[shift : shift + size] for shift in range(width)]
            )
            responses = (
                self.filters.reshape(n_filters, -1) @ windows.reshape(size, -1).T
            )
            first, last = (
                np.searchsorted(starts, [start, start + size - 1], "right") - 1
            )
            bounds = np.clip(starts[first : last + 2] - start, 0, size)
            block_max = np.maximum.reduceat(responses, bounds[:-1], axis=1).T
            texts = slice(first, last + 1)
            if static_channel is not None:
                block_argmax = [
                    start + a + responses[:, a:b].argmax(1)
                    for a, b in zip(bounds, bounds[1:])
                ]
                max_positions[texts] = np.where(
                    block_max > pooled[texts], block_argmax, max_positions[texts]
                )
            pooled[texts] = np.maximum(pooled[texts], block_max)
        return pooled, max_positions

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.biases, 0)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with default settings. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _word_log_odds(
    words: np.ndarray, offsets: np.ndarray, labels: np.ndarray, min_texts: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the bucket vocabulary and the positive-class log-count ratio of each embedding row.

    The three variants exclude one negative text containing the word, one positive text, and none.
    Training on the first two (leave-one-out) prevents label leakage through rare words.
    """
    text_buckets = [np.unique(words[start:end]) for start, end in pairwise(offsets)]
    buckets, doc_freqs = np.unique(
        np.concatenate([words[:0, 0], *text_buckets]), return_counts=True
    )
    pos_buckets = np.concatenate([words[:0, 0], *compress(text_buckets, labels)])
    pos_fraction = (len(pos_buckets) + 1) / (doc_freqs.sum() + 2)
    in_vocab = doc_freqs >= min_texts
    pos_counts = np.bincount(
        np.searchsorted(buckets, pos_buckets), minlength=len(buckets)
    )[in_vocab]
    neg_counts = doc_freqs[in_vocab] - pos_counts
    log_odds = np.zeros((3, in_vocab.sum() + 1), np.float32)
    for variant, (pos_excluded, neg_excluded) in enumerate([(0, 1), (1, 0), (0, 0)]):
        pos_smoothed = (
            np.maximum(pos_counts - pos_excluded, 0) / pos_fraction + _EVIDENCE_PRIOR
        )
        neg_smoothed = (
            np.maximum(neg_counts - neg_excluded, 0) / (1 - pos_fraction)
            + _EVIDENCE_PRIOR
        )
        log_odds[variant, 1:] = np.log(pos_smoothed / neg_smoothed)
    return pd.Index(buckets[in_vocab]), log_odds
