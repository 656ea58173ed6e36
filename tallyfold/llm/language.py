"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. The bytes of each window are embedded, convolved with
filters of several widths and max-pooled, and a softmax layer outputs a probability per language.
A text's prediction is the mean over all its windows, weighted by their letter counts. Inference
takes a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import get_bytes_and_offsets, map_texts, get_group_positions
from tallyfold.llm.columns import sanitize_utf8
from tallyfold.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PADDING_SYMBOL = 256
_IS_LETTER_BYTE = np.array(
    [byte > 127 or chr(byte).isalpha() for byte in range(256)] + [False]
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)
# Sized so that a batch's activations fit in one CPU core's cache.
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture and training hyperparameters.

    Training samples at most ``max_per_language`` documents per language and up to ``excerpts``
    evenly spaced excerpts per document, each two windows long. By default that is 1 MB per
    language. More than ``max_languages`` distinct labels raise an error.
    """

    max_per_language: int = 1000
    max_languages: int = 250
    excerpts: int = 4
    window: int = 128
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 12
    embedding_size: int = 8
    steps: int = 900
    batch_size: int = 64
    rate: float = 0.02


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of ``length`` lowercased symbols per start, padded from its end offset."""
    indices = starts + np.arange(length)[:, None]
    return np.where(
        indices < ends,
        _LOWERCASE_TABLE[data.take(indices, mode="clip")],
        _PADDING_SYMBOL,
    )


@dataclass(frozen=True)
class LanguageModel:
    """The trained network. Narrower filters are zero-padded to the maximum filter width."""

    languages: list[str]
    window: int
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def widest(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-position activations, pooled activations and class probabilities."""
        embedded = self.embedding.take(
            sliding_window_view(windows, self.widest, axis=0), axis=0
        )
        activations = embedded.reshape(-1, len(self.filters)) @ self.filters
        activations = activations.reshape(*embedded.shape[:2], -1)
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return activations, pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter array."""
        activations, pooled, grad_logits = self.forward(windows)
        example_indices = np.arange(len(labels))
        grad_logits[example_indices, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        # With max pooling, only the bytes at a filter's peak activation contribute to its gradient.
        max_positions = activations.argmax(axis=0)[:, :, None] + np.arange(self.widest)
        symbols = windows[max_positions, example_indices[:, None, None]]
        embedded = self.embedding[symbols]
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding,
            symbols,
            (grad_pooled[:, :, None] * self.filters.T).reshape(embedded.shape),
        )
        return {
            "embedding": grad_embedding,
            "filters": np.einsum(
                "eft,ef->tf", embedded.reshape(*grad_pooled.shape, -1), grad_pooled
            ),
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely ``language`` of each text and its probability as ``score``."""
        data, offsets = get_bytes_and_offsets(texts)
        text_indices, window_indices = get_group_positions(
            -(-np.diff(offsets) // self.window)
        )
        starts = offsets[text_indices] + window_indices * self.window
        ends = offsets[text_indices + 1]
        votes = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            # Overlap windows by the filter width minus one so no n-gram is lost at a boundary.
            windows = _extract_windows(
                data, starts[batch], ends[batch], self.window + self.widest - 1
            )
            letter_counts = _IS_LETTER_BYTE[windows[: self.window]].sum(axis=0)
            np.add.at(
                votes,
                text_indices[batch],
                self.forward(windows)[2] * letter_counts[:, None],
            )

        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        language = np.where(
            has_letter, np.array(self.languages)[votes.argmax(axis=1)], UNDETERMINED
        )
        score = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        score[language == UNDETERMINED] = 0
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def fit(
    excerpts: pa.Array, labels: list[str], config: LanguageTrainingConfig
) -> LanguageModel:
    """Train with Adam on random windows of the excerpts, sampling languages uniformly.

    Most steps use windows shorter than full length so that the network also handles short texts.
    """
    rng = np.random.default_rng(0)
    languages, label_ids, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = np.arange(max(widths)).repeat(config.embedding_size)[:, None] < widths

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    class_names = languages.tolist() or [UNDETERMINED]
    model = LanguageModel(
        class_names,
        config.window,
        embedding=init_weights(0.5, _PADDING_SYMBOL + 1, config.embedding_size),
        filters=init_weights(0.2, *filter_mask.shape) * filter_mask,
        filter_bias=init_weights(0, len(widths)),
        output=init_weights(0.1, len(widths), len(class_names)),
        output_bias=init_weights(0, len(class_names)),
    )
    data, offsets = get_bytes_and_offsets(excerpts)
    sorted_indices = np.argsort(label_ids, kind="stable")
    class_offsets = np.cumsum(class_counts) - class_counts
    moments = {}
    for step in range(1, config.steps + 1 if len(class_names) > 1 else 0):
        batch_labels = rng.integers(len(class_names), size=config.batch_size)
        batch_indices = sorted_indices[
            class_offsets[batch_labels] + rng.integers(class_counts[batch_labels])
        ]
        length = max(config.window >> step % 4, 1)
        starts = offsets[batch_indices]
        ends = offsets[batch_indices + 1]
        starts = rng.integers(starts, np.maximum(ends - length, starts) + 1)
        ends = np.minimum(ends, starts + length)
        gradients = model.gradients(
            _extract_windows(data, starts, ends, length + model.widest - 1),
            batch_labels,
        )
        gradients["filters"] *= filter_mask
        step_size = (
            config.rate
            * (1 - step / (config.steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            mean, mean_square = moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_square = 0.99 * mean_square + 0.01 * gradient**2
            moments[name] = mean, mean_square
            getattr(model, name)[...] -= (
                step_size * mean / (np.sqrt(mean_square) + 1e-8)
            )
    return model


def _sample_per_label(keys: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Return a stratified sample of the keys with the lowest hashes for each label.

    Keys are pre-filtered by a hash threshold derived from the label's count, so only about twice
    the sample size is shuffled for ranking.
    """
    counts = dict(
        keys.groupBy("label").count().limit(config.max_languages + 1).collect()
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    fractions = [2 * config.max_per_language / count for count in counts.values()]
    fraction_by_label = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions)).cast(
        "map<string, double>"
    )
    normalized_hash = F.xxhash64("key") / 2.0**64 + 0.5
    candidates = keys.filter(
        normalized_hash <= fraction_by_label[F.col("label")]
    ).distinct()
    return top_n_per_group(
        candidates, ["label"], [normalized_hash], config.max_per_language
    )


def train_language_model(
    documents: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample of the labelled documents that contain at least one letter.

    The key is used only for sampling. The result does not depend on row order or partitioning, and
    duplicate rows count once. If no document qualifies, the model predicts ``und`` for every text.
    """
    labelled = documents.select(
        F.col(key).alias("key"),
        F.col(label).alias("label"),
        sanitize_utf8(text).alias("text"),
    ).filter(F.col("label").isNotNull())
    sampled_keys = _sample_per_label(labelled.select("key", "label"), config)
    # Safe to broadcast: there are at most max_languages * max_per_language keys.
    sample = labelled.join(F.broadcast(sampled_keys), ["key", "label"], "left_semi")
    sample = sample.filter(F.col("text").rlike(_LETTER_PATTERN))

    text_bytes = F.col("text").cast("binary")
    excerpt_size = 2 * config.window
    stride = F.greatest(
        F.ceil(F.length(text_bytes) / config.excerpts).cast("int"), F.lit(excerpt_size)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(text_bytes) - config.window, F.lit(1)), stride
    )
    excerpt = F.explode(
        F.transform(starts, lambda start: F.substring(text_bytes, start, excerpt_size))
    )
    rows = sample.select("label", excerpt).distinct().collect()
    examples = sorted((language, bytes(chunk)) for language, chunk in rows)
    excerpts = pa.array([chunk for _, chunk in examples], pa.binary())
    return fit(excerpts, [language for language, _ in examples], config)


def _predict_language(model: LanguageModel, text: str) -> Column:
    return map_texts(text, model.predict, "language string, score double")


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, breaking ties by language name.

    Null texts and texts without letters get ``und`` with score 0. Long texts are not truncated.
    All rows, including duplicates, and all other columns are preserved. Empty input returns an
    empty DataFrame.
    """
    prediction = _predict_language(model, text)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep the documents predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all the languages the model was trained on. Texts without letters are
    always dropped. The remaining rows are returned unchanged.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _predict_language(model, text)
    return documents.filter(
        prediction["language"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
