"""Language identification with a byte-level convolutional neural network (based on Kim, 2014).

The network embeds bytes, applies convolution filters of several widths, max-pools each filter's
activations and predicts the language with a softmax. It processes fixed-length windows in
batches. Each text is split into overlapping windows, and their predictions are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from deedworks.llm.batches import map_texts
from deedworks.llm.corpus import draw, sanitize_text, sampling_fraction
from deedworks.llm.learning import optimize_with_adam, initial_weights, softmax
from deedworks.llm.saved_models import load_arrays, save_arrays
from deedworks.llm.words import spans_to_indexes, text_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 16
# Windows overlap so that every filter-width byte sequence fits entirely within some window.
STRIDE = WINDOW_BYTES - max(WIDTHS) + 1
WINDOWS_PER_BATCH = 64
STEPS, BATCH, RATE = 800, 128, 0.02
SPACE = ord(" ")
# Digits, punctuation and control characters carry no language signal, so map them to spaces.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded byte windows and the window count for each text.

    Texts without letters produce no windows.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    counts = -(-np.diff(offsets) // STRIDE) * has_letter
    window_indexes = spans_to_indexes(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + STRIDE * window_indexes
    padded = np.frombuffer(data.translate(LETTERS_ONLY) + bytes(WINDOW_BYTES), np.uint8)
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES) >= (np.repeat(offsets[1:], counts) - starts)[:, None]
    ] = SPACE
    return windows, counts


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. ``filters`` has one (width * EMBEDDING, FILTERS) matrix per width."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_languages: int, rng: np.random.Generator) -> ByteNetwork:
        n_features = FILTERS * len(WIDTHS)
        return cls(
            embedding=rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            filters=[
                initial_weights(rng, width * EMBEDDING, FILTERS) for width in WIDTHS
            ],
            filter_bias=np.zeros(n_features, np.float32),
            output=initial_weights(rng, n_features, n_languages),
            output_bias=np.zeros(n_languages, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            *self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return max-width byte n-grams and each width's activations, by position and window."""
        ngrams = sliding_window_view(windows, max(WIDTHS), axis=1).transpose(1, 0, 2)
        patches = self.embedding.take(ngrams, axis=0).reshape(STRIDE * len(windows), -1)
        shape = STRIDE, len(windows), FILTERS
        return ngrams, [
            (patches[:, : len(bank)] @ bank).reshape(shape) for bank in self.filters
        ]

    def _classify(self, activations: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with one row per window and one column per language."""
        result = np.empty((len(windows), len(self.output_bias)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            result[batch] = self._classify(self._convolve(windows[batch])[1])[1]
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``weights``.

        Gradients flow only through the positions selected by max pooling.
        """
        ngrams, activations = self._convolve(windows)
        features, d_logits = self._classify(activations)
        rows = np.arange(len(windows))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_features = d_logits @ self.output.T * (features > 0)
        d_embedding = np.zeros_like(self.embedding)
        d_filters = []
        d_by_width = np.hsplit(d_features, len(WIDTHS))
        for width, bank, activation, d_pooled in zip(
            WIDTHS, self.filters, activations, d_by_width
        ):
            argmax_bytes = ngrams[
                activation.argmax(axis=0), rows[:, None], :width
            ].astype(np.int64)
            patches = self.embedding[argmax_bytes].reshape(len(windows), FILTERS, -1)
            d_filters.append(np.einsum("wfp,wf->pf", patches, d_pooled))
            indexes = (
                argmax_bytes[..., None] * EMBEDDING + np.arange(EMBEDDING)
            ).ravel()
            np.add.at(
                d_embedding.reshape(-1),
                indexes,
                (d_pooled[:, :, None] * bank.T).ravel(),
            )
        d_output = features.T @ d_logits
        return [
            d_embedding,
            *d_filters,
            d_features.sum(axis=0),
            d_output,
            d_logits.sum(axis=0),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` lists the labels in the network's output order."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def _predictions(self, texts: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            windows, counts = byte_windows(texts)
            letter_counts = np.count_nonzero(windows != SPACE, axis=1)[:, None]
            weighted_probs = self.network.probabilities(windows) * letter_counts
            starts = counts.cumsum() - counts
            votes[counts > 0, 1:] = np.add.reduceat(weighted_probs, starts[counts > 0])
        labels = pa.array([UNDETERMINED, *self.languages]).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays([labels, scores.round(5)], ["lang", "score"])

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and its mean probability as ``score``.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the
        model has no languages. Ties go to the language that sorts first.
        """
        return map_texts(self._predictions, text, "struct<lang: string, score: double>")


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new path."""
    overrides = {
        "languages": model.languages,
        "filters": np.vstack(model.network.filters),
    }
    save_arrays(spark, path, vars(model.network) | overrides)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    arrays = load_arrays(spark, path)
    arrays["filters"] = np.split(arrays["filters"], EMBEDDING * np.cumsum(WIDTHS[:-1]))
    return LanguageModel(tuple(arrays.pop("languages").tolist()), ByteNetwork(**arrays))


def _sample_windows(texts: pa.Array, max_windows: int) -> pa.Array:
    """Sample up to ``max_windows`` evenly spaced windows per text and concatenate their bytes."""
    windows, counts = byte_windows(texts)
    samples = []
    for start, count in zip(counts.cumsum() - counts, counts, strict=True):
        n_samples = min(max_windows, count)
        midpoints = (2 * np.arange(n_samples) + 1) * count // max(2 * n_samples, 1)
        samples.append(windows[start + midpoints].tobytes())
    return pa.array(samples, pa.binary())


def _training_windows(
    docs: DataFrame, max_documents: int, windows_per_doc: int
) -> pa.Table:
    """Collect ``windows`` from a stratified sample of distinct texts, with equal ``lang`` quotas."""
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(max_documents + 1).collect()
    )
    if len(lang_counts) > max_documents:
        raise ValueError(
            f"{max_documents} documents are too few for one of each language"
        )
    quota = max_documents // max(len(lang_counts), 1)
    rates = [sampling_fraction(quota, count) for count in lang_counts.values()]
    rate_map = map_from_arrays(lit(list(lang_counts)), lit(rates)).cast(
        "map<string, double>"
    )
    windows = map_texts(
        lambda texts: _sample_windows(texts, windows_per_doc), "text", "binary"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        labelled.withColumn("draw", draw("text"))
        .filter(col("draw") < rate_map[col("lang")])
        .select("lang", "draw", windows.alias("windows"))
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def train_language_model(
    docs: DataFrame, max_documents: int = 8_000, windows_per_doc: int = 16
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_documents`` documents.

    Documents are sampled by text hash and deduplicated, and each contributes at most
    ``windows_per_doc`` windows. Rows with a null ``lang`` or no letters contribute none.
    """
    sample = _training_windows(docs, max_documents, windows_per_doc)
    data, offsets = text_bytes(sample["windows"].combine_chunks())
    windows = np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES)
    doc_indexes = np.repeat(np.arange(len(sample)), np.diff(offsets) // WINDOW_BYTES)
    encoded = sample["lang"].combine_chunks().take(doc_indexes).dictionary_encode()
    languages = tuple(encoded.dictionary.to_pylist())
    labels = encoded.indices.to_numpy()
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(len(languages), rng)

    def compute_gradients() -> list[np.ndarray]:
        batch_indexes = rng.integers(len(labels), size=BATCH)
        return network.gradients(windows[batch_indexes], labels[batch_indexes])

    optimize_with_adam(
        network.weights(), compute_gradients, STEPS if len(languages) > 1 else 0, RATE
    )
    return LanguageModel(languages, network)
