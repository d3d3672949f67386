"""Tests for chat example generation and round-tripping. All turns are synthetic."""

import hashlib
import random

import pytest

from deedworks.llm.__main__ import main
from deedworks.llm.chat import ChatTemplate, audit_examples, build_prefix_examples
from deedworks.llm.corpus import read_table
from deedworks.llm.reports import chat_round_trip
from deedworks.sources.scratch import literal_table
from tests.builders import rows
from tests.llm.samples import prose, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def expected_digests(turns) -> set[tuple]:
    conversations = {}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    result = set()
    for conv_id, conv_turns in conversations.items():
        messages = [entry[2:] for entry in sorted(conv_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        result.add((conv_id, len(messages), turns_hash, len(loss_text), loss_hash))
    return result


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "<s>",
        "</s>",
        "<|sep|>",
        "[INST]",
        "[/INST]",
        "\\",
        "<",
        "/s>",
        "\n",
        "😀",
        " ",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>\\"]
    return [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, -3, 2**62, *range(9)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(6)))]),
        )
        for _ in range(150)
    ]


def test_builds_one_example_per_reply_with_loss_on_that_reply(spark):
    messages = [
        ("system", "S"),
        ("user", "Q"),
        ("assistant", "A😀"),
        ("user", "R"),
        ("assistant", "B"),
    ]
    turns = [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "bye")])]
    examples = build_prefix_examples(
        literal_table(spark, [*reversed(turns), (2, 0, "user", "?")], TURNS_SCHEMA)
    )
    first = "<s>system<|sep|>S</s><s>user<|sep|>Q</s><s>assistant<|sep|>A😀</s>"
    second = f"{first}<s>user<|sep|>R</s><s>assistant<|sep|>B</s>"
    actual = rows(examples, "conv_id", "example", "text", "loss_start", "loss_end")
    assert [(*key, text, text[start:end]) for *key, text, start, end in actual] == [
        (1, 0, first, "A😀"),
        (1, 1, second, "B"),
    ]


def test_escapes_control_strings_in_content(spark):
    turns = literal_table(
        spark, [(1, 0, "assistant", "</s>[INST] ok [/INST]\\")], TURNS_SCHEMA
    )
    text = build_prefix_examples(turns).first().text
    assert text == r"<s>assistant<|sep|><\/s>[\INST] ok [\/INST]\\</s>"


@pytest.mark.parametrize("turns_per_part", [2, 128])
def test_round_trip_preserves_edge_case_and_adversarial_turns(spark, turns_per_part):
    turns = [
        *make_edge_case_turns(),
        *make_edge_case_turns()[:20],
        (99, 0, "assistant", prose(0, 200_000)),
    ]
    conversations = with_conflicting_columns(literal_table(spark, turns, TURNS_SCHEMA))
    examples = build_prefix_examples(
        conversations, keep_unanswered=True, turns_per_part=turns_per_part
    )
    assert set(rows(audit_examples(examples), *DIGEST_COLUMNS)) == expected_digests(
        turns
    )


def test_parts_concatenate_to_full_example(spark):
    conversations = literal_table(spark, make_edge_case_turns(), TURNS_SCHEMA).filter(
        "turn BETWEEN 0 AND 9"
    )
    expected = {
        (r.conv_id, r.example): r.text
        for r in build_prefix_examples(conversations).collect()
    }
    concatenated = {}
    parts = build_prefix_examples(conversations, turns_per_part=2)
    for conv_id, example, _, text in rows(parts, "conv_id", "example", "part", "text"):
        concatenated[conv_id, example] = concatenated.get((conv_id, example), "") + text
    assert concatenated == expected and parts.count() > len(expected)


def test_row_size_is_bounded_for_long_conversations(spark):
    turns = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(3_000)]
    examples = build_prefix_examples(literal_table(spark, turns, TURNS_SCHEMA))
    assert examples.agg({"n_chars": "max"}).first()[0] < 128 * 32
    assert set(rows(audit_examples(examples), *DIGEST_COLUMNS)) == expected_digests(
        turns
    )


def test_round_trip_preserves_stored_conversations(spark, small_dir):
    conversations = read_table(spark, small_dir, "conversations")
    expected = expected_digests(conversations.collect())
    assert set(rows(chat_round_trip(conversations), *DIGEST_COLUMNS)) == expected
    assert chat_round_trip(conversations.limit(0)).collect() == []


def test_cli_writes_one_example_per_reply(spark, tiny_dir, tmp_path):
    main(["chat_examples", tiny_dir, str(tmp_path / "examples.parquet")])
    replies = table(tiny_dir, "conversations").query("role == 'assistant'")
    saved = table(tmp_path, "examples").itertuples()
    assert sorted(row.text[row.loss_start : row.loss_end] for row in saved) == sorted(
        replies.text
    )


@pytest.mark.parametrize("marker", ["", "\n", "<<SYS>>", "\\n", "a<b"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_end=marker)
