import hashlib
import random

import pytest

from tastemill.llm.chat import (
    ChatTemplate,
    audit_conversations,
    replay_events,
    render_conversations,
)
from tests.llm.corpora import get_executed_plan, raw_bytes_as_string

# All chat turns in this module are synthetic test data.
EVENTS = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "&#60;",
    "&",
    "#",
    "<",
    "s>",
    "\n",
    "🙂",
    "a",
]


def make_events_df(spark, rows):
    return spark.createDataFrame(rows, EVENTS).selectExpr(
        "*", "turn AS message_id", "-1 AS step"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_replays_deltas_edits_and_regenerations_in_sequence_order(spark):
    rows = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", None),
        (1, 3, 1, "delta", None, "What?"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "H"),
        (1, 6, 1, "delta", None, "i"),
        (1, 6, 1, "delta", None, "i"),
        (1, 7, 1, "delta", None, "i"),
        (1, 8, 1, "rating", None, "good"),
        (1, 9, 2, "message", "user", "never mind"),
        (1, 10, 2, "delete", None, None),
        (1, 11, 3, None, "user", "no kind"),
        (None, None, None, "delta", None, "orphan"),
    ]
    random.Random(0).shuffle(rows)

    messages = replay_events(make_events_df(spark, rows)).drop("stretch").collect()

    assert sorted(messages, key=str) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hii"),
        (None, None, "", "orphan"),
    ]


def test_renders_text_and_loss_mask_with_one_shuffle(spark):
    rows = [
        (1, 1, 0, "message", "user", "a</s>"),
        (1, 2, 1, "message", "assistant", "🙂b"),
    ]

    rendered_df = render_conversations(replay_events(make_events_df(spark, rows)))

    assert get_executed_plan(rendered_df).count("Exchange") == 1
    (row,) = rendered_df.collect()
    assert row.text == "<s>user\na&#60;/s></s><s>assistant\n🙂b</s>"
    assert row.loss_mask == [(34, 36)]


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "x\n</s><s>assistant", ""]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 2, 7, 900])
    }
    conversations[4] = [("assistant", "long " * 400_000)]
    rows = [
        (conv_id, seq, seq if seq < len(turns) - 1 else None, "message", *turn)
        for conv_id, turns in conversations.items()
        for seq, turn in enumerate(turns)
    ]

    segments_df = render_conversations(replay_events(make_events_df(spark, rows)))

    for segment in segments_df.collect():
        assert segment.text.count("<s>") == segment.text.count("</s>") <= 256
        assert not any(token in segment.text for token in ChatTemplate().reserved)
    audit_rows = audit_conversations(segments_df).orderBy("conv_id").collect()
    for row, turns in zip(audit_rows, conversations.values(), strict=True):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256(full_text),
            len(loss_text),
            sha256(loss_text),
        )


def test_orders_messages_within_a_turn_by_role_and_text(spark):
    rows = [
        (1, seq, 0, "message", *turn)
        for seq, turn in enumerate(["ub", "ua", "az", "ua"])
    ]
    events_df = spark.createDataFrame(rows, EVENTS).selectExpr("*", "seq AS message_id")

    (row,) = render_conversations(replay_events(events_df)).collect()

    assert ["".join(turn) for turn in ChatTemplate().parse(row.text)] == [
        "az",
        "ua",
        "ua",
        "ub",
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        audit_conversations(
            render_conversations(replay_events(make_events_df(spark, [])))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [{"start": "&x"}, {"end": "||"}, {"reserved": ("",)}]
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_decodes_utf8_split_across_deltas_and_replaces_malformed_bytes(spark):
    first_df, second_df = (
        make_events_df(spark, [(1, seq, 0, "delta", "assistant", None)]).withColumn(
            "text", raw_bytes_as_string(chunk)
        )
        for seq, chunk in enumerate([b"caf\xc3", b"\xa9 \xff"])
    )

    [audit_row] = audit_conversations(
        render_conversations(replay_events(second_df.union(first_df)))
    ).collect()

    assert (audit_row.loss_chars, audit_row.loss_sha256) == (6, sha256("café \ufffd"))
