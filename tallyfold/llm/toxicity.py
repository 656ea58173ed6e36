"""Toxicity scoring with a sparse logistic regression trained by FTRL-proximal.

Features are words, word stems, bigrams and skip-grams, hashed to 32 bits. A feature's value
measures how far its count exceeds the expected count in a clean text of the same length. Each
weight has its own learning rate, and the L1 penalty keeps nearly all weights at exactly zero, so
the model is only a few kilobytes, is serialized with the tasks, and scores without a shuffle. See
McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import iter_text_chunks, map_texts, sorted_distinct
from tallyfold.llm.columns import sanitize_utf8
from tallyfold.llm.words import Words, chain
from tallyfold.operators.distribution import sample_n

TOXICITY_THRESHOLD = 0.7
# Distance 1 produces bigrams; larger distances produce skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths act as stems, so inflected forms share features.
_STEM_BYTES = (3, 5, 7)
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for training the toxicity model.

    The sample contains at most ``max_per_class`` untruncated texts per label and stops after the
    chunk that exceeds ``max_bytes``. Both labels have the same cap because toxic texts are rare.
    ``min_documents`` is a feature's minimum document frequency in the sample. ``rate`` and
    ``smoothing`` are FTRL's alpha and beta, and ``l1`` and ``l2`` are its penalties per pass.
    Word pairs are scaled by ``pair_value`` and words by 1, so the model favors single words.
    ``neutral_uses`` is a pseudocount added to both classes in the log-count ratio, which limits
    the effect of a few chance occurrences in toxic texts.
    """

    max_per_class: int = 5000
    max_bytes: int = 48 << 20
    min_documents: int = 2
    passes: int = 8
    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 0.15
    l2: float = 0.0
    pair_value: float = 0.5
    neutral_uses: float = 12.0


class _Example(NamedTuple):
    """A training example: a text's distinct features, their counts, its word count and label."""

    features: np.ndarray
    counts: np.ndarray
    length: int
    label: int


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all feature occurrences and the word count of each text.

    An occurrence is packed as ``text_index * 2^32 + hash``. Word hashes are even, pair hashes odd.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    text_indices = words.text_of
    high_bits = text_indices.astype(np.uint64) << 32
    occurrences = [high_bits | (word_hashes >> 33 << 1)]
    for stem_hashes in map(words.hashes, _STEM_BYTES):
        occurrences.append(
            (high_bits | (stem_hashes >> 33 << 1))[stem_hashes != word_hashes]
        )
    for distance in _PAIR_DISTANCES:
        pair_hashes = chain(
            word_hashes[:-distance] + (distance > 1), word_hashes[distance:]
        )
        same_text = text_indices[:-distance] == text_indices[distance:]
        occurrences.append((high_bits[distance:] | (pair_hashes >> 32) | 1)[same_text])
    return np.concatenate(occurrences), np.bincount(text_indices, minlength=len(texts))


def _log_excess_counts(counts: np.ndarray, expected: np.ndarray | float) -> np.ndarray:
    """Return the add-one smoothed log2 ratio of observed to expected counts, clipped below at 0."""
    return np.maximum(np.log2((counts + 1.0) / (expected + 1.0)), 0)


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the sorted hashes of features with nonzero weight, their weights and a bias.

    ``clean_rates`` holds each feature's frequency per word of clean text.
    """

    features: np.ndarray
    weights: np.ndarray
    clean_rates: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        # A small bitmap prefilter discards most occurrences before the binary search.
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.features >> (32 - _FILTER_BITS)] = True
        occurrences, lengths = extract_hashed_features(texts)
        occurrences = occurrences[
            prefilter[occurrences.astype(np.uint32) >> (32 - _FILTER_BITS)]
        ]
        occurrences, counts = np.unique(occurrences, return_counts=True)
        indices, is_known = _search_sorted(self.features, occurrences.astype(np.uint32))
        text_indices = (occurrences[is_known] >> 32).astype(np.int64)
        terms = self.weights[indices] * _log_excess_counts(
            counts[is_known], self.clean_rates[indices] * lengths[text_indices]
        )
        return pa.array(
            _sigmoid(self.bias + np.bincount(text_indices, terms, len(texts)))
        )


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matches in ``sorted_keys`` and a mask of the matched ``values``."""
    indices = np.searchsorted(sorted_keys, values)
    is_match = indices < len(sorted_keys)
    is_match[is_match] = sorted_keys[indices[is_match]] == values[is_match]
    return indices[is_match].astype(np.int32), is_match


def _iter_examples(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[_Example]:
    """Yield one example with hashed features per text until ``max_bytes`` is reached."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            if max_bytes > 0:
                texts = batch["text"][chunk]
                labels = batch["label"][chunk].to_pylist()
                max_bytes -= texts.nbytes
                occurrences, lengths = extract_hashed_features(texts)
                occurrences, counts = np.unique(occurrences, return_counts=True)
                starts = np.searchsorted(
                    occurrences, np.arange(1, len(texts), dtype=np.uint64) << 32
                )
                by_text = (
                    np.split(array.astype(np.uint32), starts)
                    for array in (occurrences, counts)
                )
                yield from map(_Example, *by_text, lengths, labels)


def _compute_feature_stats(
    examples: list[_Example], num_features: int, pseudocount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's rate per clean word and its toxic-to-clean log-count ratio.

    The ratio follows Wang and Manning, "Baselines and bigrams" (2012), clipped below at 0. Scaling
    features by it lets a rare insult overcome the L1 penalty with few examples.
    """
    log_counts = np.zeros((2, num_features))
    clean_counts = np.zeros(num_features)
    for features, counts, _, label in examples:
        log_counts[label, features] += _log_excess_counts(counts, 0)
        if not label:
            clean_counts[features] += counts
    class_totals = log_counts.sum(axis=1, keepdims=True) + 1
    smoothed_clean, smoothed_toxic = (
        log_counts * (class_totals.sum() / class_totals) + pseudocount
    )
    clean_word_count = sum(example.length for example in examples if not example.label)
    return clean_counts / max(clean_word_count, 1), np.maximum(
        np.log(smoothed_toxic / smoothed_clean), 0
    )


def _fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    num_features: int,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Run FTRL-proximal on (indices, inputs, label) rows and return the weights, then the bias."""
    z = np.zeros(num_features + 1)
    grad_sq_sums = np.zeros(num_features + 1)
    # The last coordinate is the bias, which has no L1 penalty.
    l1 = np.append(np.full(num_features, config.l1 * config.passes), 0)

    def compute_weights(indices):
        thresholded_z = z[indices] - np.clip(z[indices], -l1[indices], l1[indices])
        return -thresholded_z / (
            (config.smoothing + np.sqrt(grad_sq_sums[indices])) / config.rate
            + config.l2 * config.passes
        )

    rng = np.random.default_rng(0)
    for _ in range(config.passes):
        for row_index in rng.permutation(len(rows)):
            indices, inputs, label = rows[row_index]
            weights = compute_weights(indices)
            old_sq_sums = grad_sq_sums[indices]
            gradient = (_sigmoid(weights @ inputs) - label) * inputs
            grad_sq_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.rate * weights
            )
    return compute_weights(slice(None))


def fit(
    batches: Iterable[pa.RecordBatch], config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Fit a model on batches of ``text`` and ``label``. With no data, every text scores 0.5."""
    examples = list(_iter_examples(batches, config.max_bytes))
    vocab = np.concatenate(
        [np.empty(0, np.uint32), *(example.features for example in examples)]
    )
    vocab = sorted_distinct(vocab, config.min_documents)
    for i, example in enumerate(examples):
        indices, is_known = _search_sorted(vocab, example.features)
        examples[i] = example._replace(
            features=indices, counts=example.counts[is_known]
        )
    clean_rates, log_count_ratios = _compute_feature_stats(
        examples, len(vocab), config.neutral_uses
    )
    scales = log_count_ratios * np.where(vocab & 1, config.pair_value, 1.0)
    rows = []
    for indices, counts, length, label in examples:
        inputs = scales[indices] * _log_excess_counts(
            counts, clean_rates[indices] * length
        )
        active = inputs > 0
        rows.append(
            (
                np.append(indices[active], len(vocab)),
                np.append(inputs[active], 1),
                label,
            )
        )
    weights = _fit_ftrl(rows, len(vocab), config) * np.append(scales, 1)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        vocab[nonzero], weights[nonzero], clean_rates[nonzero], float(weights[-1])
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Other labels, including null, are ignored. Sampling uses a hash of the key, so the result does
    not depend on row order or partitioning. Duplicate rows count once.
    """
    keyed_labels = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    clean, toxic = (
        sample_n(
            keyed_labels.filter(F.col("label") == value).distinct(),
            "key",
            config.max_per_class,
            seed=0,
        )
        for value in (0, 1)
    )
    texts = documents.select(
        F.col(key_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    # The broadcast side has at most 2 * max_per_class keys.
    sample = (
        texts.join(F.broadcast(clean.union(toxic)), "key").repartition(1).distinct()
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(batches, config)
        model_fields = vars(model) | {"features": model.features.astype(np.int64)}
        yield pa.record_batch({name: [values] for name, values in model_fields.items()})

    schema = "features array<bigint>, weights array<double>, clean_rates array<double>, bias double"
    sorted_sample = sample.sortWithinPartitions(F.xxhash64("key"), "label")
    rows = sorted_sample.mapInArrow(fit_partition, schema).collect()
    features, weights, clean_rates, bias = rows[0] if rows else ([], [], [], 0.0)
    return ToxicityModel(
        np.array(features, np.uint32), np.array(weights), np.array(clean_rates), bias
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Counts are not normalized by text length, so a single insult in a long text is detected, while
    words expected by chance in any long text contribute nothing. Null, empty and wordless texts
    are scored from the bias alone. All rows, including duplicates, and all other columns are
    preserved; an empty input gives an empty result.
    """
    scored = documents.withColumn("score", map_texts(text_col, model.scores, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return documents.filter(map_texts(text_col, model.scores, "double") < threshold)
