"""Chat formatting: rebuild conversations from their event logs and render them for training.

Events are partitioned by conversation and turn range, so long conversations span partitions.
Sorting by sequence, aggregating events and rendering all reuse this single shuffle.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

_AUDIT = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, the role, a newline, the text and ``end``.

    To prevent special token injection, delimiters and ``reserved`` strings in a role or text have
    their first character escaped as a numeric entity such as ``&#60;``. The ampersand in ``&#`` is
    escaped the same way.
    """

    start: str = "<s>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learnt_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;\d\n][^&\n]*", token) for token in self.controls
        ):
            raise ValueError("a control string could be confused with an escape")
        if (
            self.start[0] in self.start[1:] + self.end[1:]
            or self.end[0] in self.end[1:]
        ):
            raise ValueError("a marker could be completed by the text next to it")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for token in ("&#", *self.controls, *extra_tokens):
            text = F.replace(
                text, F.lit(token), F.lit(f"&#{ord(token[0])};{token[1:]}")
            )
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"&#([0-9]+);", lambda entity: chr(int(entity[1])), text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for turn in formatted.split(self.end)[:-1]:
            role, _, text = turn.removeprefix(self.start).partition("\n")
            yield self.unescape(role), self.unescape(text)


def replay_events(events: DataFrame, segment_turns: int = 256) -> DataFrame:
    """Replay events into final messages: ``conv_id``, ``stretch``, ``turn``, ``role``, ``text``.

    The message key is (``conv_id``, ``turn``, ``message_id``), with null-safe equality. Each event
    also has a ``seq``, ``kind``, ``role`` and ``text``. Events are applied in ``seq`` order:

    - ``message``, ``edit`` and ``regenerate`` overwrite the text;
    - ``delta`` appends to the text;
    - ``delete`` removes the message, unless a later overwrite recreates it.

    The latest non-null role is used. Null texts and missing roles become empty strings. Events are
    deduplicated and unknown kinds are ignored. A null ``seq`` sorts first, and deltas sort last on
    ties. A multibyte character may span two deltas; bytes that are still invalid UTF-8 after
    concatenation are replaced with U+FFFD.
    """
    message_keys = ["conv_id", "stretch", "turn", "message_id"]
    is_reset = F.col("kind") != "delta"
    event_window = Window.partitionBy(*message_keys).orderBy(
        "seq", ~is_reset, "kind", "text", "role"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .where(F.col("kind").isin("delta", *_RESET_EVENT_KINDS))
        .withColumn("stretch", F.expr(f"turn DIV {segment_turns}"))
        .repartition("conv_id", "stretch")
        .distinct()
        .withColumn("step", F.row_number().over(event_window))
        .withColumn("role", F.last("role", ignorenulls=True).over(full_window))
        .withColumn(
            "restart",
            F.max(F.when(is_reset, F.col("step")).otherwise(0)).over(full_window),
        )
        .where("step >= restart")
        .groupBy(*message_keys, "role")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "kind", "text"))).alias(
                "steps"
            )
        )
        .where("steps[0].kind != 'delete'")
        .selectExpr(
            *message_keys[:3],
            "make_valid_utf8(coalesce(role, '')) AS role",
            "make_valid_utf8(array_join(steps.text, '')) AS text",
        )
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 256,
) -> DataFrame:
    """Render replayed messages as rows of ``conv_id``, ``segment``, ``text`` and ``loss_mask``.

    Each row holds at most ``segment_turns`` messages; concatenate rows in ``segment`` order to
    rebuild a longer conversation. Messages are ordered by ``turn`` (nulls last), then role and
    text. The loss mask lists the end-exclusive code point ranges of the text written by
    ``template.learnt_role``.
    """
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role"), "\n"), F.lit("\n")
    )
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "text"
    )
    numbered_turns = messages.select(
        "conv_id",
        "stretch",
        (F.row_number().over(turn_window) - 1).alias("number"),
        (F.col("role") == template.learnt_role).alias("learnt"),
        F.length(header).alias("head_chars"),
        F.concat(header, template.escape(F.col("text")), F.lit(template.end)).alias(
            "formatted"
        ),
    ).withColumn("piece", F.expr(f"number DIV {segment_turns}"))
    segment_keys = ["conv_id", "stretch", "piece"]
    turn_end = F.sum(F.length("formatted")).over(
        Window.partitionBy(*segment_keys).orderBy("number")
    )
    start = turn_end - F.length("formatted") + F.col("head_chars")
    end = turn_end - len(template.end)
    span = F.when(F.col("learnt"), F.struct(start.alias("start"), end.alias("end")))
    return (
        numbered_turns.withColumn("span", span)
        .groupBy(*segment_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "formatted"))).alias(
                "turns"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_mask"),
        )
        .selectExpr(
            "conv_id",
            "struct(stretch IS NULL AS unnumbered, stretch, piece) AS segment",
            "array_join(turns.formatted, '') AS text",
            "loss_mask",
        )
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute checksums of their turns and loss mask spans.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Hashing is
    order-dependent, so one task streams each conversation in order without loading it all.
    """
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(
        partial(_digest_conversations, template, arrow_schema(_AUDIT)), _AUDIT
    )


def _digest_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    conversations = groupby(segments, key=lambda segment: segment["conv_id"])
    digests = (
        {"conv_id": conv_id, **_digest_conversation(template, group)}
        for conv_id, group in conversations
    )
    for digest_batch in batched(digests, 4096):
        yield pa.RecordBatch.from_pylist(list(digest_batch), schema)


def _digest_conversation(template: ChatTemplate, segments: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for role, text in template.parse(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_mask"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
