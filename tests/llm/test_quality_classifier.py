"""Tests for the quality classifier: brute-force word vector checks, gradient checks and held-out scores."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from deedworks.llm import quality_classifier, reports, word_vectors
from deedworks.llm.corpus import read_table
from deedworks.llm.learning import sigmoid
from deedworks.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_model,
)
from deedworks.sources.scratch import literal_table
from tests.builders import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def hash_word_features(text: str, n_slots: int) -> list[int]:
    return [xxh3_64_intdigest(word.encode()) % n_slots for word in text.split()]


def test_word_vector_is_sum_of_context_index_vectors(spark):
    texts = [prose(1, 300), "", "alone", prose(2, 40), prose(2, 40)]
    index_vectors = np.zeros((64, 8), int)
    for sign, positions in zip(
        word_vectors.INDEX_SIGNS, word_vectors.index_vector_positions(64, 8)
    ):
        index_vectors[np.arange(64), positions] += sign
    expected = np.zeros_like(index_vectors)
    for slots in (hash_word_features(text, 64) for text in texts):
        for pos, slot in enumerate(slots):
            expected[slot] += (
                index_vectors[slots[max(pos - 2, 0) : pos + 3]].sum(axis=0)
                - index_vectors[slot]
            )
    actual = np.zeros_like(index_vectors)
    for slot, sums in word_vectors.context_sums(
        documents(spark, texts), 64, 8, 2
    ).collect():
        actual[slot] = sums
    np.testing.assert_array_equal(actual, expected)


def test_pooling_covers_every_word_of_a_long_text():
    vectors = np.random.default_rng(0).normal(size=(64, 4)).astype(np.float32)
    text = prose(3, 3 * word_vectors.POOLING_WORDS + 1)
    embeddings = vectors[hash_word_features(text, 64)]
    expected = [
        *embeddings.mean(axis=0),
        *np.abs(np.diff(embeddings, axis=0)).mean(axis=0),
        np.log1p(len(embeddings)),
    ]
    pooled = word_vectors.pool_vectors(pa.array(["", text]), vectors)
    np.testing.assert_allclose(pooled, [np.zeros(9), expected], atol=1e-5)


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(quality_classifier, "WEIGHT_DECAY", 0.0)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    shapes = [(3, 4), 4, 4, 1]
    network = quality_classifier.Network(
        0.0, 2.0, *(rng.normal(size=shape) for shape in shapes)
    )

    def compute_loss() -> float:
        logits = network.logits(features)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(features, labels)
    ):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=weights.shape)
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(true_logits)).astype(float)
    assert quality_classifier.fit_temperature(3 * true_logits, labels) == pytest.approx(
        3, 0.06
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, small_dir):
    scores = reports.quality_scores(spark, small_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(table(small_dir, "documents").doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(table(small_dir, "labels"))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.02


def test_scores_are_unaffected_by_held_out_labels_partitioning_and_reload(
    spark, tiny_dir, tmp_path
):
    docs, labels = (
        read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    flipped = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    path = str(tmp_path / "model")
    quality_classifier.save_quality_model(
        spark, reports.train_quality_with_holdout(docs, labels), path
    )
    loaded = quality_classifier.load_quality_model(spark, path)
    retrained = reports.train_quality_with_holdout(
        docs.repartition(3), labels.withColumn("quality", flipped)
    )
    assert rows(docs.select(loaded.score("text"))) == rows(
        docs.select(retrained.score("text"))
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark):
    clean = [prose(seed, 60) for seed in range(30)]
    # Deliberately corrupted copies.
    corrupted = [text.replace(" ", "### ") for text in clean]
    records = [
        *enumerate([*clean, *corrupted, *EDGE_CASE_TEXTS]),
        (0, clean[0]),
        (None, prose(99, 200_000)),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, records))
    labels = [(n, int(n < 30)) for n in range(60)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        docs, literal_table(spark, labels, LABELS_SCHEMA), max_examples=40
    )
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[60] == scores[61]
    )
    filtered = filter_by_quality_score(docs, model, 0.3)
    assert filtered.schema.names == docs.schema.names
    assert [
        doc_id
        for (doc_id,) in rows(filtered, "doc_id")
        if doc_id is None or doc_id < 60
    ] == [None, 0, *range(30)]


def test_model_trained_without_labels_returns_neutral_scores(spark):
    empty_docs = documents(spark, [])
    model = train_quality_model(empty_docs, literal_table(spark, [], LABELS_SCHEMA))
    assert (
        rows(documents(spark, ["some text", None]).select(model.score("text")))
        == [(0.5,)] * 2
    )
    assert filter_by_quality_score(empty_docs, model, 0.3).collect() == []
