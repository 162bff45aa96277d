"""Tests for chat event replay and chat template round trips. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from crewledger.llm.chat_events import format_conversations
from crewledger.llm.chat_template import checksum_transcripts, parse, render, unescape
from crewledger.session import materialize
from tests.llm.support import table, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows

EVENT_SCHEMA = "conv_id bigint, message_no bigint, seq bigint, kind string, role string, text string"

fragments = st.sampled_from(
    [*"\\#/<]\n a🌴%", "### Assistant: ", "</turn>\n", "turn>", "User"]
)
adversarial_texts = st.lists(fragments, max_size=8).map("".join)


def conversations(transcripts_df):
    turns_by_conv = {}
    for row in transcripts_df.orderBy(asc_nulls_last("part")).collect():
        turns_by_conv.setdefault(row.conv_id, []).extend(parse(row.text))
    return turns_by_conv


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    text, spans = render(turns)

    assert parse(text) == turns
    assert text.count("### ") == text.count("</turn>") == len(turns)
    span_texts = [unescape(text[start:end]) for start, end in spans]
    assert span_texts == [content for role, content in turns if role == "assistant"]


def test_template_escapes_text_and_rejects_truncated_input():
    assert render([("user", "a ## b"), ("assistant", "c\\d")]) == (
        "### User: a #\\# b</turn>\n### Assistant: c\\\\d</turn>\n",
        [(40, 44)],
    )
    with pytest.raises(ValueError, match="template"):
        parse("### User: cut short")


def test_out_of_order_events_are_applied_in_sequence_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Whats 2+2"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Five"),
        (1, 0, 4, "edit", None, "What is 2+2?"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Fo"),
        (1, 1, 6, "delta", None, "Fo"),
        (1, 1, 7, "delta", None, "ur"),
        (1, 1, 8, "delta", None, "."),
        (1, 1, 9, "delta", None, "."),
        (1, 2, 10, "message", "user", "Oops"),
        (1, 2, 11, "delete", None, None),
        (1, 2, 12, "delta", None, "late"),
        (1, 3, 13, "typing", "user", "..."),
        (1, 1, 14, None, None, "?"),
        (2, 0, 1, "message", "user", "Gone"),
        (2, 0, 2, "delete", None, None),
        (None, None, None, "delta", None, "c"),
        (None, None, 1, "delta", None, "b"),
        (None, None, 1, "delta", None, "a"),
        (None, None, 1, "message", None, ""),
        (None, 7, 1, "message", "critic", None),
    ]
    random.Random(0).shuffle(events)
    events_df = add_conflicting_columns(
        table(spark, events, EVENT_SCHEMA), "n_turns", "loss_spans"
    )

    assert conversations(format_conversations(events_df)) == {
        1: [("user", "What is 2+2?"), ("assistant", "Four..")],
        None: [("critic", ""), ("", "abc")],
    }


def test_large_conversation_spans_partitions_and_yields_one_checksum_row(
    spark, many_partitions
):
    turns = [(("user", "assistant")[n % 2], f"### {n} 🌴") for n in range(3000)]
    turns[5] = ("assistant", "long \\" * 200_000)
    events_df = table(
        spark,
        [(9, n, n, "message", *turn) for n, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )

    transcripts_df = format_conversations(events_df, messages_per_part=100)

    assert transcripts_df.select(spark_partition_id()).distinct().count() > 4
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    checksums = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    ]
    assert rows(checksum_transcripts(transcripts_df)) == [
        (9, 3000, checksums[0], len(loss_text), checksums[1], len(render(turns)[0]))
    ]


@pytest.mark.parametrize("sizes", [{None: 7, 1: 2, 2: 9, 3: 1}, {None: 2, 1: 8, 2: 3}])
def test_checksums_mix_of_single_and_multipart_conversations(
    spark, many_partitions, sizes
):
    texts_by_conv = {
        conv_id: [f"{conv_id}.{n}" for n in range(size)]
        for conv_id, size in sizes.items()
    }
    events = [
        (conv_id, n, n, "message", "assistant", text)
        for conv_id, texts in texts_by_conv.items()
        for n, text in enumerate(texts)
    ]
    transcripts_df = materialize(
        format_conversations(table(spark, events, EVENT_SCHEMA), messages_per_part=3)
    )

    checksums_df = checksum_transcripts(transcripts_df).select(
        "conv_id", "n_turns", "loss_sha256"
    )

    assert_same_rows(
        rows(checksums_df),
        [
            (conv_id, len(texts), hashlib.sha256("".join(texts).encode()).hexdigest())
            for conv_id, texts in texts_by_conv.items()
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(checksum_transcripts(format_conversations(table(spark, [], EVENT_SCHEMA))))
        == []
    )
