"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example is the conversation up to and including a reply, and the loss mask covers only that
reply. To keep row and group sizes bounded, turns are bucketed into parts by turn number, and an
example has one row per part that it spans. Only very long conversations need more than one row.
Turns with the same number always fall in the same part, as do turns with a null number.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedworks.llm.corpus import sanitize_text
from deedworks.operators.skew import join_on

ASSISTANT = "assistant"
AUDIT_DDL = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_examples bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders and parses turns in the format ``<s>role<|sep|>text</s>``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first
    character of any delimiter or reserved token (``reserves``). This prevents content from being
    interpreted as a control string.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserves: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls()} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or first_chars & set(c[1:])
            for c in self.controls()
        ):
            raise ValueError(
                "A control string needs two characters or more and no backslash, and the "
                "characters that control strings open with may occur nowhere else in them"
            )

    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserves

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls():
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` as a formatted turn."""
        start, sep, end = map(lit, (self.turn_start, self.role_end, self.turn_end))
        return concat(
            start, self.escape(turn["role"]), sep, self.escape(turn["text"]), end
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            fields = split(body, re.escape(self.role_end))
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        raw_turns = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(raw_turns, lambda turn: turn != ""), parse_turn)


def _plan_examples(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Return one row per example and part; ``cut`` is the number of turns used from the last part.

    Only roles are read, not texts. The window runs over one narrow row per part, not every turn.
    """
    roles = sort_array(collect_list(struct("unnumbered", "turn", "role")))["role"]
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy(asc_nulls_last("range.number"))
    part, n_turns = col("part"), size("roles")

    def is_example_end(cut: Column) -> Column:
        keep_final_turn = lit(keep_unanswered) & col("is_final") & (cut == n_turns)
        return (element_at("roles", cut) == ASSISTANT) | keep_final_turn

    parts = (
        turns.groupBy("range")
        .agg(roles.alias("roles"))
        .withColumn("conv_id", col("range.conv_id"))
        .withColumn("part", row_number().over(ordered_window) - 1)
        .withColumn("is_final", part == F.max(part).over(conv_window))
        .withColumn("cuts", F.filter(sequence(lit(1), n_turns), is_example_end))
        .withColumn("earlier", F.sum(size("cuts")).over(ordered_window) - size("cuts"))
        .withColumn("n_examples", F.sum(size("cuts")).over(conv_window))
    )
    examples = (
        parts.repartition("range")
        .select("*", posexplode("cuts").alias("nth", "cut"))
        .select(
            "conv_id",
            (col("earlier") + col("nth")).alias("example"),
            "n_examples",
            (part + 1).alias("n_parts"),
            "cut",
            explode(sequence(lit(0), part)).alias("part"),
        )
    )
    ranges = parts.select("conv_id", "part", "range")
    return join_on(examples, ranges, ["conv_id", "part"], "inner", null_safe=True)


def build_prefix_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = 128,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each conversation has ``n_examples`` examples, indexed by ``example``. An example is the
    concatenated ``text`` of its ``n_parts`` rows, ordered by ``part``. Its loss mask covers code
    points [``loss_start``, ``loss_end``) of the last row; both columns are null in earlier rows.
    If a conversation does not end in a reply, ``keep_unanswered`` adds an example with no loss
    mask so that every turn appears in the output.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Texts are never truncated, other columns are dropped, and empty input
    produces no rows.
    """
    range_number = floor(col("turn") / turns_per_part).alias("number")
    turns = conversations.select(
        struct("conv_id", range_number).alias("range"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    )
    parts = (
        turns.groupBy("range")
        .agg(sorted_turns.alias("turns"))
        .withColumn("rendered", transform("turns", template.render))
        .withColumn("whole", array_join("rendered", ""))
        .withColumn("whole_chars", length("whole"))
    )
    is_last = col("part") == col("n_parts") - 1
    prefix = array_join(F.slice("rendered", 1, col("cut")), "")
    target = when(is_last, element_at("turns", col("cut")))
    loss_end = when(
        target["role"] == ASSISTANT, col("n_chars") - len(template.turn_end)
    )
    return (
        parts.join(_plan_examples(turns, keep_unanswered), "range")
        .withColumn("text", when(is_last, prefix).otherwise(col("whole")))
        .withColumn(
            "n_chars", when(is_last, length("text")).otherwise(col("whole_chars"))
        )
        .select(
            *("conv_id", "example", "n_examples", "part", "n_parts", "text", "n_chars"),
            (loss_end - length(template.escape(target["text"]))).alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Compute a conversation's totals and digests, streaming its parts in order one at a time."""
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_examples"), 0
    )
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["trained"].encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from ``build_prefix_examples`` output.

    Turns are parsed from the last example and hashed as role and text, each followed by a
    newline. The loss digest covers the unescaped text of all loss masks, concatenated in order
    with no separator.
    """
    start = col("loss_start")
    end = col("loss_end")
    masked = template.unescape(substr(col("text"), start + 1, end - start)).alias(
        "masked"
    )
    turns = when(col("example") == col("n_examples") - 1, template.parse(col("text")))
    replies = sort_array(
        collect_list(when(start.isNotNull(), struct("example", masked)))
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parts = (
        examples.groupBy("conv_id", "part")
        .agg(
            flatten(collect_list(turns)).alias("turns"),
            array_join(replies["masked"], "").alias("trained"),
            F.sum("n_chars").alias("formatted_chars"),
            count(start).alias("n_examples"),
        )
        .withColumn("transcript", array_join(lines, ""))
        .withColumns({"n_turns": size("turns"), "loss_chars": length("trained")})
        .drop("turns")
    )
    schema = StructType([examples.schema["conv_id"], *StructType.fromDDL(AUDIT_DDL)])
    arrow_schema = to_arrow_schema(schema)

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_conversations, schema)
