"""Tests for each corpus pipeline stage, using the previous stage's output as input."""

from collections import Counter

import pytest

import corpus_pipeline
from deedworks.llm.corpus import read_table
from deedworks.sources.scratch import literal_table, materialize
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


@pytest.fixture(scope="module")
def stages(spark, tiny_dir) -> list:
    """Return the input documents followed by each stage's output, as pandas DataFrames."""
    results = [read_table(spark, tiny_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tiny_dir)))
    return [result.toPandas() for result in results]


def texts(docs) -> dict:
    return dict(zip(docs.doc_id, docs.text))


def test_intermediate_stages_preserve_columns_and_values(stages):
    input_rows = set(stages[0].itertuples(index=False))
    for result in stages[1:-1]:
        assert list(result.columns) == list(stages[0].columns)
        assert set(result.itertuples(index=False)) <= input_rows


def test_classifier_drops_low_quality_and_keeps_clean_documents(stages, tiny_dir):
    labels = table(tiny_dir, "labels")
    retention_rates = (
        labels.doc_id.isin(stages[1].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rates[0] <= 0.1 and retention_rates[1] >= 0.97


def test_deduplication_keeps_first_document_per_group(stages):
    first_ids = {
        first_id
        for _, first_id in brute_force.simhash_groups(texts(stages[1])).values()
    }
    assert sorted(stages[2].doc_id) == sorted(first_ids) and len(first_ids) < len(
        stages[1]
    )


def test_decontamination_drops_only_contaminated_documents(stages, tiny_dir):
    overlaps = brute_force.overlaps(
        texts(stages[2]), table(tiny_dir, "benchmark").to_numpy()
    )
    clean_ids = [
        doc_id
        for doc_id, (n_words, n_hit, _) in overlaps.items()
        if not n_hit or 20 * n_hit < n_words
    ]
    assert sorted(stages[3].doc_id) == sorted(clean_ids) and len(clean_ids) < len(
        stages[2]
    )


def test_mixing_upsamples_documents_and_sharding_assigns_all_rows(stages):
    words_before, words_after = (
        sum(map(len, map(brute_force.words, docs.text))) for docs in stages[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert set(Counter(stages[4].doc_id).values()) == {1, 2}
    assert Counter(stages[5].doc_id) == Counter(stages[4].doc_id)
    assert stages[5].shard.nunique() > 40


def run_pipeline(spark, docs, tiny_dir, input_dir):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    for name in ("labels", "benchmark"):
        table(tiny_dir, name).to_parquet(input_dir / f"{name}.parquet")
    return corpus_pipeline.run(spark, str(input_dir))


def test_pipeline_handles_edge_case_rows(spark, stages, tiny_dir, tmp_path):
    base_docs = read_table(spark, tiny_dir, "documents")
    edge_case_rows = [
        (None, text, None, None, None) for text in (*EDGE_CASE_TEXTS, prose(0, 100_000))
    ]
    docs = base_docs.union(base_docs).union(
        literal_table(spark, edge_case_rows, base_docs.schema.toDDL())
    )
    result = run_pipeline(
        spark, with_conflicting_columns(docs), tiny_dir, tmp_path
    ).toPandas()
    assert result.doc_id.value_counts().max() == 2 and result.shard.notna().all()
    assert set(result["a.b"]) == {"a.b"} and set(result.key) == {"key"}
    assert result.doc_id.nunique() > 0.7 * len(stages[3])


def test_empty_input_yields_empty_output(spark, tiny_dir, tmp_path):
    empty_docs = read_table(spark, tiny_dir, "documents").limit(0)
    result = run_pipeline(spark, empty_docs, tiny_dir, tmp_path)
    assert (
        result.columns == [*empty_docs.columns, "slot", "shard"]
        and result.collect() == []
    )
