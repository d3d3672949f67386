"""Tests for lookup table balance and stability, shard assignment and shard writing."""

from collections import Counter

import pytest
import xxhash

from deedworks.llm import reports, sharding
from deedworks.llm.sharding import (
    assign_shards,
    assign_slots,
    shard_names,
    write_shards,
)
from tests.builders import rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    with_conflicting_columns,
)


def test_assigns_slots_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert "".join(assign_slots(["c", "a", "b"], 7)) == "babacca"


def test_slots_are_balanced_and_adding_a_shard_reassigns_few():
    before = assign_slots(shard_names(64))
    after = assign_slots(shard_names(65))
    assert set(Counter(before).values()) == {1024, 1025}
    reassigned = [new for old, new in zip(before, after) if old != new]
    assert reassigned.count("shard-00064") == 1008 and len(reassigned) < 0.03 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [(["a"], 9), ([], 7), (["a", "a"], 7), (list("abc"), 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_parameters(shards, n_slots):
    with pytest.raises(ValueError):
        assign_slots(shards, n_slots)


def test_assigns_documents_to_slot_owners_without_shuffle(spark, small_dir, capsys):
    sharded = reports.document_shards(spark, small_dir)
    slot_owners = assign_slots(shard_names(64))
    hashes = [xxhash.xxh64_intdigest(n.to_bytes(8, "little"), 42) for n in range(1000)]
    slots = [(value - (value >> 63 << 64)) % len(slot_owners) for value in hashes]
    expected = [(doc_id, slot, slot_owners[slot]) for doc_id, slot in enumerate(slots)]
    assert rows(sharded, "doc_id", "slot", "shard") == expected
    sharded.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in (" Exchange", "Python", "Arrow", "ExistingRDD")
    )


def test_edge_case_rows_are_sharded_and_written_exactly_once(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        *((None, str(n)) for n in range(30)),
    ]
    sharded = reports.shard_documents(
        with_conflicting_columns(make_docs_with_ids(spark, records))
    )
    assert sorted(sharded.schema.names) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMNS]
    )
    assert sharded.filter("doc_id IS NULL").select("shard").distinct().count() > 15
    manifest = write_shards(sharded, str(tmp_path / "shards"))
    assert rows(manifest, "shard", "n_rows") == rows(sharded.groupBy("shard").count())
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(stored, "doc_id", "text", "shard") == rows(
        sharded, "doc_id", "text", "shard"
    )


def test_empty_input_yields_empty_manifest(spark, tmp_path):
    sharded = assign_shards(documents(spark, []), ["a"], n_slots=7)
    assert write_shards(sharded, str(tmp_path / "shards")).collect() == []
