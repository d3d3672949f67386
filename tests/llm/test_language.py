"""Tests for the byte-level language classifier: windowing, gradients and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from deedworks.llm import language, reports
from deedworks.llm.corpus import read_table
from deedworks.llm.language import ByteNetwork, byte_windows, train_language_model
from deedworks.sources.scratch import literal_table
from tests.builders import rows
from tests.llm.samples import documents, prose, table, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
# Syllables for generating text in a synthetic language.
CYRILLIC_SYLLABLES = "жа шо цы ля мю".split()


def test_windows_cover_each_text_without_crossing_boundaries():
    text = prose(0, 100)
    windows, counts = byte_windows(pa.array(["Éa, 1B", "12 !", "", text]))
    assert counts.tolist()[:3] == [1, 0, 0]
    assert windows[0].tobytes().decode().rstrip() == "éa   b"
    assert windows[1:, : language.STRIDE].tobytes().decode().rstrip() == text


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    embedding, *filters, bias, output, output_bias = (
        weights.astype(float) for weights in ByteNetwork.untrained(3, rng).weights()
    )
    network = ByteNetwork(embedding, filters, bias, output, output_bias)
    windows = rng.integers(256, size=(5, language.WINDOW_BYTES), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(windows, labels), strict=True
    ):
        loss_before = compute_loss()
        delta = 1e-8 * rng.normal(size=weights.shape)
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    masked_lang = expr("IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    docs = read_table(spark, small_dir, "documents").withColumn("lang", masked_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = reports.document_languages(spark, tmp_path).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    holdout = predictions[predictions.held_out].merge(table(small_dir, "documents"))
    assert (holdout.lang_pred == holdout.lang).groupby(
        holdout.lang
    ).mean().min() >= 0.95
    assert "xx" not in set(predictions.lang_pred)


def test_learns_rare_language_and_predicts_from_full_text(spark):
    labelled = [(prose(n, 30), "aa") for n in range(500)]
    labelled += [(prose(n, 30, CYRILLIC_SYLLABLES), "zz") for n in range(5)] * 2
    labelled += [(None, "aa"), ("123", "digits"), (prose(0, 9), None)]
    training_docs = with_conflicting_columns(
        literal_table(spark, labelled, LABELLED_SCHEMA)
    )
    model = train_language_model(training_docs, max_documents=30)
    assert model.languages == ("aa", "zz")
    mostly_cyrillic = f"{prose(1, 50_000)} {prose(2, 150_000, CYRILLIC_SYLLABLES)}"
    texts = [prose(900, 8).upper(), mostly_cyrillic, None, "", "12 × 3 😀"]
    _, predictions = zip(
        *rows(documents(spark, texts).select("doc_id", model.predict("text")))
    )
    assert [prediction.lang for prediction in predictions] == [
        "aa",
        "zz",
        "und",
        "und",
        "und",
    ]
    assert (
        predictions[0].score > 0.95 > predictions[1].score > 0.7
        and predictions[2].score == 0
    )


@pytest.mark.parametrize(
    ("labelled", "guess"), [([], ("und", 0.0)), ([("x", "aa")], ("aa", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, labelled, guess):
    model = train_language_model(literal_table(spark, labelled, LABELLED_SCHEMA))
    assert rows(documents(spark, ["text"]).select(model.predict("text"))) == [(guess,)]
    assert documents(spark, []).select(model.predict("text")).collect() == []


def test_save_and_load_preserves_predictions(spark, tmp_path):
    model = language.LanguageModel(
        ("aa", "zz"), ByteNetwork.untrained(2, np.random.default_rng(0))
    )
    language.save_language_model(spark, model, str(tmp_path / "model"))
    loaded = language.load_language_model(spark, str(tmp_path / "model"))
    docs = documents(spark, [prose(0, 40), prose(0, 40, CYRILLIC_SYLLABLES)])
    assert rows(docs.select(loaded.predict("text"))) == rows(
        docs.select(model.predict("text"))
    )
