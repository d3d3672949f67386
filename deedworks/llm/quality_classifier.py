"""Document quality classifier: pooled word vectors, a two-layer network and temperature scaling.

Word vectors are learned from all documents without labels. The network is trained on a bounded
sample of the labelled documents. The temperature (Guo et al., 2017) is fitted on out-of-fold
predictions, so that scores are calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from deedworks.llm.batches import lists_to_matrix, map_texts, matrix_to_lists
from deedworks.llm.corpus import bounded_sample, unpack_rows
from deedworks.llm.learning import optimize_with_adam, initial_weights, sigmoid
from deedworks.llm.saved_models import load_arrays, save_arrays
from deedworks.llm.word_vectors import learn_word_vectors, pool_vectors, pooled_width

HIDDEN_UNITS = 32
STEPS = 400
BATCH = 128
RATE = 0.01
WEIGHT_DECAY = 1e-3
CALIBRATION_FOLDS = 4
TEMPERATURES = np.geomspace(0.25, 16.0, 121)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and one logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.hidden, self.hidden_bias, self.output, self.output_bias]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, activations, activations @ self.output + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[2].astype(np.float64)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy with weight decay, in ``weights`` order."""
        inputs, activations, logits = self._layers(features)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output) * (activations > 0)
        return [
            inputs.T @ hidden_grads + WEIGHT_DECAY * self.hidden,
            hidden_grads.sum(axis=0),
            activations.T @ logit_grads + WEIGHT_DECAY * self.output,
            logit_grads.sum(keepdims=True),
        ]


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network on labels in [0, 1]. With no examples, every logit is zero."""
    rng = np.random.default_rng(0)
    scaling_data = (
        features if len(labels) else np.zeros((1, features.shape[1]), np.float32)
    )
    network = Network(
        centre=scaling_data.mean(axis=0),
        spread=scaling_data.std(axis=0) + 0.01,
        hidden=initial_weights(rng, features.shape[1], HIDDEN_UNITS),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(labels), size=BATCH)
        return network.gradients(features[batch_idx], labels[batch_idx])

    optimize_with_adam(
        network.weights(), compute_batch_gradients, STEPS if len(labels) else 0, RATE
    )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Labels are smoothed as in Platt scaling to avoid overconfidence on an error-free sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    smoothed = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    losses = [
        (np.logaddexp(0, logits / t) - smoothed * logits / t).sum()
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _out_of_fold_logits(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    logits = np.zeros(len(labels))
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        holdout = folds == fold
        logits[holdout] = fit_network(features[~holdout], labels[~holdout]).logits(
            features[holdout]
        )
    return logits


@dataclass(frozen=True)
class QualityModel:
    """A trained quality model. Its size depends on hyperparameters, not on corpus size."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        logits = self.network.logits(
            pool_vectors(texts, self.vectors).astype(np.float64)
        )
        return pa.array(sigmoid(logits / self.temperature).round(9))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text, treating null as empty."""
        return map_texts(self._scores, text, "double")


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model to a new path."""
    arrays = {"vectors": model.vectors, "temperature": model.temperature}
    save_arrays(spark, path, arrays | vars(model.network))


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by ``save_quality_model``."""
    arrays = load_arrays(spark, path)
    vectors = arrays.pop("vectors")
    temperature = float(arrays.pop("temperature"))
    return QualityModel(vectors, Network(**arrays), temperature)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vectors: np.ndarray | None = None,
) -> QualityModel:
    """Train word vectors on all ``docs`` and the network on ``labels`` (doc_id, label).

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    Null labels, null ids and labels with no matching document are ignored. Duplicate ids become
    one example with the mean of their labels. With no examples, all scores are 0.5.
    Pass ``vectors`` to use an embedding table of a different size or from another corpus.
    """
    vectors = learn_word_vectors(docs) if vectors is None else vectors
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("label").cast("int")).alias("label")
    )
    matched = mean_labels.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(bounded_sample(matched, max_examples, "doc_id"))
    pooled = map_texts(
        lambda texts: matrix_to_lists(pool_vectors(texts, vectors)),
        "text",
        "array<float>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", pooled.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    features = lists_to_matrix(examples["features"], pooled_width(vectors))
    targets = examples["label"].to_numpy().astype(np.float32)
    temperature = fit_temperature(_out_of_fold_logits(features, targets), targets)
    return QualityModel(vectors, fit_network(features, targets), temperature)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return rows scoring at least ``min_score``, with all their columns and without a shuffle.

    Scores depend only on the text, so duplicate rows and rows with nulls are filtered like any
    other. Empty input returns no rows.
    """
    scored = docs.select(struct("*").alias("row"), model.score("text").alias("score"))
    return unpack_rows(scored.filter(col("score") >= min_score))
