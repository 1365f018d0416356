"""Test event log replay against hand-written conversations, and exact render/parse round trips.

All chat turns are synthetic test data.
"""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlode.llm.chat import ChatTemplate, format_conversations
from tests.llm.texts import with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TEMPLATE = ChatTemplate()
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<[\\\n😀", "/s>", "INST]", "|im_end|>"])
)


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | TEXT_STRATEGY.map("".join),
            TEXT_STRATEGY.map("".join),
        )
    )
)
@settings(deadline=None)
def test_render_round_trips_turns_and_loss_spans(turns):
    rendered, spans = TEMPLATE.render(turns, ["assistant"])
    assert TEMPLATE.parse(rendered) == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [
        TEMPLATE.unescape(rendered[start:end]) for start, end in spans
    ] == assistant_texts
    assert not any(control in rendered for control in TEMPLATE.reserved)


def test_only_control_strings_are_escaped():
    assert TEMPLATE.escape(r"a\n <b> [1] </s> <\/s>") == r"a\n <b> [1] <\/s> <\\/s>"


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<SYS>>")


def test_applies_events_in_sequence_order(spark):
    event_rows = [
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 1, 0, 1, "message", "assistant", None),
        (1, 1, 0, 2, "delta", None, "What"),
        (1, 0, 0, 3, "edit", None, "Hello"),
        (1, 1, 0, 4, "regenerate", None, "Hi"),
        *[(1, 1, 0, seq, "delta", None, "!") for seq in (5, 5, 10)],
        (1, 2, 0, 6, "message", "user", "oops"),
        (1, 2, 0, 7, "delete", None, None),
        (1, 2, 0, 8, "delta", None, "late"),
        (1, 1, 0, 9, "typing", "user", "ignored"),
        (2, None, None, None, "message", None, "last"),
        (2, 0, 2, 0, "message", "user", "x" * 600_000),
        (2, 0, 1, 1, "delta", None, "a"),
        (2, 0, 1, 1, "message", "user", "b"),
        (3, 0, 0, 0, None, "user", "ignored"),
        (None, 0, 0, 0, "delta", "tool", ""),
    ]
    random.Random(1).shuffle(event_rows)
    events_df = with_conflicting_columns(
        spark.createDataFrame(event_rows, EVENTS_SCHEMA)
    )
    parts = (
        format_conversations(events_df).orderBy("conv_id", "block", "part").collect()
    )
    assert [(row.conv_id, row.n_turns, TEMPLATE.parse(row.text)) for row in parts] == [
        (None, 1, [("tool", "")]),
        (1, 2, [("user", "Hello"), ("assistant", "Hi!!")]),
        (2, 2, [("user", "ba"), ("user", "x" * 600_000)]),
        (2, 1, [("", "last")]),
    ]
    assert parts[1].text == (
        "<|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi!!<|im_end|>"
    )
    assert parts[1].loss_spans == [(72, 76)]


def test_splits_large_conversation_into_bounded_parts_across_partitions(spark):
    events_df = spark.sql(
        "SELECT 1, id, 0, id, 'message', 'user', string(id) FROM range(9000)"
    )
    column_names = [field.split()[0] for field in EVENTS_SCHEMA.split(",")]
    formatted_df = format_conversations(events_df.toDF(*column_names), part_chars=500)
    parts = sorted(formatted_df.withColumn("task", F.spark_partition_id()).collect())
    turns = TEMPLATE.parse("".join(row.text for row in parts))
    assert turns == [("user", str(number)) for number in range(9_000)]
    assert (
        len({row.task for row in parts}) > 1 and max(row.n_turns for row in parts) < 100
    )


def test_empty_event_log_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], EVENTS_SCHEMA)).isEmpty()
