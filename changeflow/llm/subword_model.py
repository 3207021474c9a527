"""A fastText-style bag-of-subwords text classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

A word's subwords are its character n-grams and the word itself. A text is represented by the mean
embedding of its distinct words' subwords and classified by a linear softmax layer. An unseen
misspelling still shares most n-grams, and therefore most embeddings, with the intended word.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.batches import iter_slices
from changeflow.llm.ragged import (
    offsets_from_lengths,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from changeflow.llm.words import RollingHash, splitmix64

_NGRAM_LENGTHS = (3, 4, 5, 6)
# Additive smoothing pseudocount for each subword, applied evenly across classes.
_SMOOTHING = 4
# Number of zero vectors included in each mean, so a single subword cannot dominate a short text.
_PADDING = 100
_FIT_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`fit_classifier`.

    Only the ``vocabulary`` most discriminative subwords get an embedding; the rest are ignored.
    ``sparsity`` is the regularization strength, which shrinks rarely useful embeddings to zero.
    """

    dimensions: int = 8
    vocabulary: int = 2000
    steps: int = 300
    rate: float = 0.2
    sparsity: float = 2e-4
    seed: int = 0


class _SubwordBags:
    """A tokenized batch of texts, with the subword hashes of each distinct word."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts.fill_null("")))
        encoded_tokens = pc.dictionary_encode(tokens.flatten())
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded_tokens.dictionary), string.punctuation
        )
        encoded_words = pc.dictionary_encode(normalized)
        self.offsets = np.asarray(tokens.offsets)
        self.words = np.asarray(encoded_words.indices)[
            np.asarray(encoded_tokens.indices)
        ]
        self.n_distinct = len(encoded_words.dictionary)

        delimited = f"<{'><'.join(np.asarray(encoded_words.dictionary))}>".encode(
            "utf-32-le"
        )
        rolling_hash = RollingHash(
            splitmix64(np.frombuffer(delimited, np.uint32).astype(np.uint64))
        )
        lengths = np.asarray(pc.utf8_length(encoded_words.dictionary)) + 2
        starts = offsets_from_lengths(lengths)[:-1]
        word_idx = [np.arange(self.n_distinct)]
        subwords = [rolling_hash.of(starts, lengths)]
        for n in _NGRAM_LENGTHS:
            counts = np.where(lengths > n, lengths - n + 1, 0)
            word_idx.append(parent_indices(offsets_from_lengths(counts)))
            subwords.append(rolling_hash.of(concat_ranges(starts, counts), n))
        self.word_of = np.concatenate(word_idx)
        self.subwords = np.concatenate(subwords)

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word index) pairs as two arrays."""
        pairs = np.sort(parent_indices(self.offsets) * self.n_distinct + self.words)
        return np.divmod(pairs[run_offsets(pairs)[:-1]], self.n_distinct)

    def shares(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse mean-pooling matrix in COO form: (text index, subword index, weight)."""
        subword_idx = vocabulary.get_indexer(self.subwords)
        parent_words = self.word_of[subword_idx >= 0]
        subword_idx = subword_idx[subword_idx >= 0]
        n_subwords = np.bincount(parent_words, minlength=self.n_distinct)
        text_idx, word_idx = self.distinct_words()
        subword_idx = subword_idx[np.argsort(parent_words)][
            concat_ranges(
                offsets_from_lengths(n_subwords)[word_idx], n_subwords[word_idx]
            )
        ]
        text_idx = np.repeat(text_idx, n_subwords[word_idx])
        bag_sizes = np.bincount(text_idx) + _PADDING
        flat_idx, counts = np.unique(
            text_idx * len(vocabulary) + subword_idx, return_counts=True
        )
        text_idx, subword_idx = np.divmod(flat_idx, len(vocabulary))
        return text_idx, subword_idx, counts / bag_sizes[text_idx]


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier with one row of ``embeddings`` per subword hash in ``vocabulary``."""

    vocabulary: pd.Index
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict class probabilities for each text. A text without words has a zero embedding."""
        return self.classify(*_SubwordBags(texts).shares(self.vocabulary), len(texts))

    def classify(
        self,
        text_idx: np.ndarray,
        subword_idx: np.ndarray,
        weights: np.ndarray,
        n_texts: int,
    ) -> np.ndarray:
        """Predict class probabilities for ``n_texts`` texts given as sparse subword weights.

        Both layers are linear, so the output layer can be applied before mean pooling.
        """
        subword_logits = (self.embeddings @ self.output).T
        logits = np.column_stack(
            [
                np.bincount(text_idx, weights * row[subword_idx], n_texts)
                for row in subword_logits
            ]
        )
        logits = logits + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_classifier(
    texts: pa.Array,
    labels: np.ndarray,
    n_classes: int,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer with Adam on one or more labelled texts.

    The loss is class-balanced: each class has equal weight regardless of its number of texts.
    """
    chunks = list(iter_slices(texts, _FIT_SLICE_BYTES))
    vocabulary, importance = _select_discriminative_subwords(
        texts, labels, n_classes, config.vocabulary
    )
    features = [_SubwordBags(texts[chunk]).shares(vocabulary) for chunk in chunks]
    features = [
        (text_idx + chunk.start, *rest)
        for chunk, (text_idx, *rest) in zip(chunks, features)
    ]
    text_idx, subword_idx, weights = map(np.concatenate, zip(*features))

    embeddings = np.zeros((len(vocabulary), config.dimensions))
    bias = np.zeros(n_classes)
    output = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, n_classes)
    )
    model = SubwordClassifier(vocabulary, embeddings, output, bias)
    lr, importance = config.rate, importance[:, None]
    optimisers = _Adam(embeddings, lr * importance), _Adam(output, lr), _Adam(bias, lr)
    targets = np.eye(n_classes)[labels]
    sample_weights = 1 / n_classes / np.bincount(labels)[labels, None]
    for _ in range(config.steps):
        logit_grads = (
            model.classify(text_idx, subword_idx, weights, len(labels)) - targets
        ) * sample_weights
        subword_grads = [
            np.bincount(subword_idx, weights * grad[text_idx], len(vocabulary))
            for grad in logit_grads.T
        ]
        subword_grads = np.column_stack(subword_grads)
        norms = np.sqrt(np.square(embeddings).sum(axis=1, keepdims=True) + 1e-4)
        gradients = (
            subword_grads @ output.T
            + config.sparsity * embeddings / norms / importance,
            embeddings.T @ subword_grads + config.sparsity / 10 * output,
            logit_grads.sum(axis=0),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return model


def _count_subwords_by_class(
    texts: pa.Array, labels: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return subwords seen more than once, with per-class counts over each text's distinct words."""
    vocabulary = np.empty(0, np.int64)
    counts = np.empty((0, n_classes), np.int32)
    for chunk in iter_slices(texts, _FIT_SLICE_BYTES):
        bags = _SubwordBags(texts[chunk])
        text_idx, word_idx = bags.distinct_words()
        subwords, inverse = np.unique(bags.subwords, return_inverse=True)
        positions = np.searchsorted(vocabulary, subwords)
        is_new = positions == np.searchsorted(vocabulary, subwords, "right")
        vocabulary = np.insert(vocabulary, positions[is_new], subwords[is_new])
        counts = np.insert(counts, positions[is_new], 0, 0)
        positions = np.searchsorted(vocabulary, subwords)
        for label in range(n_classes):
            doc_freq = np.bincount(
                word_idx[labels[chunk][text_idx] == label], minlength=bags.n_distinct
            )
            counts[positions, label] += np.bincount(
                inverse, doc_freq[bags.word_of]
            ).astype(np.int32)
    is_repeated = counts.sum(axis=1) > 1
    return vocabulary[is_repeated], counts[is_repeated]


def _select_discriminative_subwords(
    texts: pa.Array, labels: np.ndarray, n_classes: int, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the most discriminative subwords and an importance weight for each.

    Subwords are ranked by the significance and size of their frequency difference between classes.
    There are far more subwords than texts, so the model would overfit without feature selection.
    """
    subwords, observed = _count_subwords_by_class(texts, labels, n_classes)
    class_priors = (observed.sum(axis=0) + 1) / (observed.sum() + n_classes)
    expected = observed.sum(axis=1, keepdims=True) * class_priors
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=1
    )
    effect_size = np.ptp(np.log(observed / class_priors + _SMOOTHING), axis=1) + 1e-3
    top_idx = np.argsort(-log_likelihood_ratio * effect_size, kind="stable")[
        :max_features
    ]
    return pd.Index(subwords[top_idx]), np.square(
        effect_size[top_idx] / effect_size[top_idx].max(initial=1e-3)
    )


class _Adam:
    """Adam optimiser that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, params: np.ndarray, lr: float | np.ndarray):
        self._values = params
        self._rate = lr
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._values -= self._rate * self._mean / (1 - 0.9**self._steps) / rms
