"""Tests for line, paragraph and passage deduplication."""

import random
import unicodedata
from collections import Counter

from pyspark.sql.functions import col

from deedworks.llm import reports
from deedworks.llm.repeated_text import remove_repeated_text
from deedworks.session import using_settings
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_with_ids,
    prose,
    table,
    with_conflicting_columns,
)

WHOLE_LINE_OPTIONS = {"min_words": 1, "piece_words": None}


def assert_offsets_match_removals(original: str, row) -> None:
    removed_offsets = {pos for start, end in row.removed for pos in range(start, end)}
    assert (
        "".join(char for pos, char in enumerate(original) if pos not in removed_offsets)
        == row.text
    )
    assert row.removed_chars == len(removed_offsets)
    assert row.removed_words == len(original.split()) - len(row.text.split())


def tokenize_lines(text: str) -> list[tuple[str, ...]]:
    lines = filter(None, map(brute_force.words, text.split("\n")))
    return [
        tuple(unicodedata.normalize("NFKC", word).lower() for word in line)
        for line in lines
    ]


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(0)
    line_pool = [f"é😀 {prose(seed, 1 + seed % 5)}" for seed in range(60)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(8))) for _ in range(40)]
    seen, expected = set(), []
    for text in texts:
        expected.append(
            "\n".join(
                line
                for line in text.split("\n")
                if not (line in seen or seen.add(line))
            )
        )
    for docs in (
        documents(spark, texts).coalesce(1),
        documents(spark, texts).repartition(5),
    ):
        actual = collect_by_id(remove_repeated_text(docs, **WHOLE_LINE_OPTIONS))
        assert [actual[n].text for n in range(40)] == expected
        for n, text in enumerate(texts):
            assert_offsets_match_removals(text, actual[n])


def test_normalises_lines_and_keeps_first_occurrence_by_rank(spark):
    docs = documents(spark, ["first\nCafé  au\tlait\nlast", " café AU lait \r\nother"])
    actual = collect_by_id(
        remove_repeated_text(docs, rank=-col("doc_id"), **WHOLE_LINE_OPTIONS)
    )
    assert (actual[0].text, actual[0].removed) == ("first\nlast", [(6, 20)])
    assert actual[1].removed == []


def test_removes_only_fully_duplicated_paragraphs(spark):
    docs = documents(spark, ["a\nb\n\nc", "a\nx\n \na b\n\nd"])
    actual = collect_by_id(
        remove_repeated_text(docs, "paragraph", **WHOLE_LINE_OPTIONS)
    )
    assert actual[1].text == "a\nx\n \nd"


def test_removes_inline_duplicate_passage_except_boundary_words(spark):
    passages = [prose(1000 + n, 51 + n) for n in range(60)]
    originals = [
        f"{prose(n, 30)} {text} {prose(100 + n, 30)}" for n, text in enumerate(passages)
    ]
    contexts = [(prose(200 + n, 25), prose(300 + n, 25)) for n in range(60)]
    with_duplicates = [
        f"{prefix} {text} {suffix}"
        for text, (prefix, suffix) in zip(passages, contexts)
    ]
    actual = collect_by_id(
        remove_repeated_text(
            documents(spark, originals + with_duplicates).repartition(3)
        )
    )
    for n, (prefix, suffix) in enumerate(contexts):
        assert actual[n].text == originals[n]
        deduplicated = actual[60 + n]
        assert max(20, 51 + n - 31) <= deduplicated.removed_words <= 51 + n
        assert deduplicated.text.startswith(prefix) and deduplicated.text.endswith(
            suffix
        )


def test_keeps_short_duplicates_unless_adjacent_to_long_duplicate(spark):
    line = prose(1, 18)
    docs = documents(
        spark, [f"Yes.\n{line}\nNo.", "Yes.\nnew\nNo.", f"No.\n{line}\nYes."]
    )
    actual = collect_by_id(remove_repeated_text(docs))
    assert [actual[n].text for n in (1, 2)] == ["Yes.\nnew\nNo.", ""]


def test_removes_duplicate_lines_below_minimum_passage_length(spark):
    lines = [prose(n, n) for n in range(4, 22)]
    contexts = [(prose(100 + n, 8), prose(200 + n, 8)) for n in range(len(lines))]
    with_duplicates = [
        f"{prefix}\n{line}\n{suffix}" for line, (prefix, suffix) in zip(lines, contexts)
    ]
    inline_occurrence = f"{prose(300, 30)} {lines[5]} {prose(301, 30)}"
    docs = documents(spark, [inline_occurrence, *lines, *with_duplicates])
    expected = [inline_occurrence, *lines, *map("\n".join, contexts)]
    for partitioned_docs in (docs.coalesce(1), docs.repartition(7)):
        assert rows(remove_repeated_text(partitioned_docs), "doc_id", "text") == [
            *enumerate(expected)
        ]


def test_deduplicates_short_lines_frequent_across_corpus(spark):
    records = [
        (0, "Menu\na\nYes."),
        (1, "Menu\nb\nYes."),
        (2, "Menu\nc\nYes.\nd\nMenu"),
    ]
    expected = [records[0], (1, "b\nYes."), (2, "c\nYes.\nd")]
    docs = make_docs_with_ids(spark, records)
    duplicated_docs = docs.union(docs)
    for partitioned_docs in (
        duplicated_docs,
        duplicated_docs.coalesce(1),
        duplicated_docs.repartition(2),
    ):
        assert rows(remove_repeated_text(partitioned_docs), "doc_id", "text") == sorted(
            2 * expected
        )


def test_handles_edge_case_rows(spark):
    shared = prose(1, 30)
    long_text = prose(2, 300_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (10, shared),
        (10, shared),
        (None, shared),
    ]
    records += [(11, f"{long_text}\n{shared}"), (12, long_text)]
    docs = with_conflicting_columns(make_docs_with_ids(spark, records))
    expected = [
        (None, ""),
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (10, shared),
        (10, shared),
        (11, long_text),
    ]
    for partitioned_docs in (docs.coalesce(1), docs.repartition(len(records))):
        assert rows(remove_repeated_text(partitioned_docs), "doc_id", "text") == [
            *expected,
            (12, ""),
        ]
    assert remove_repeated_text(documents(spark, [])).collect() == []


def test_empties_corpus_duplicates_and_preserves_clean_documents(spark, small_dir):
    docs = table(small_dir, "documents").sort_values("doc_id")
    actual = collect_by_id(reports.deduplicated_texts(spark, small_dir))
    duplicates = docs[docs.text.duplicated() & (docs.text.str.split().str.len() >= 20)]
    assert len(duplicates) and not any(
        actual[doc_id].text.strip() for doc_id in duplicates.doc_id
    )
    line_counts = Counter(line for text in docs.text for line in tokenize_lines(text))
    seen_lines = set()
    seen_passages = set()
    n_exact = 0
    for doc in docs.itertuples():
        assert_offsets_match_removals(doc.text, actual[doc.doc_id])
        lines, expected = tokenize_lines(doc.text), []
        for line in lines:
            if line not in seen_lines or (len(line) <= 3 and line_counts[line] <= 3):
                expected.append(line)
            seen_lines.add(line)
        words = [word for line in lines for word in line]
        n_exact += tokenize_lines(actual[doc.doc_id].text) == expected
        assert actual[doc.doc_id].removed_words >= len(words) - sum(map(len, expected))
        # A clean document has no duplicate lines and no duplicate passage of a full chunk (16 words).
        passages = [tuple(words[pos : pos + 16]) for pos in range(len(words) - 15)]
        if expected == lines and len(set(passages) - seen_passages) == len(passages):
            assert not actual[doc.doc_id].removed
        seen_passages.update(passages)
    assert n_exact > 0.75 * len(docs)


def test_skew_join_splits_identical_rows_across_tasks(spark, capsys):
    passage = prose(0, 60)
    docs = spark.range(0, 3_000, 1, 8).selectExpr(
        "if(id % 3 = 1, null, id) AS doc_id",
        f"if(id % 3 = 1 OR id = 0, '{passage}', string(id)) AS text",
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    with using_settings(spark, skew_join_settings):
        actual = remove_repeated_text(docs)
        modified_rows = [
            (row.doc_id, row.text) for row in actual.collect() if row.removed
        ]
    assert modified_rows == [(None, "")] * 1_000
    actual.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
