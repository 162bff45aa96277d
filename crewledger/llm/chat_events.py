"""Reconstruct conversations from a chat event log.

The log has columns ``conv_id``, ``message_no`` (the message's position in its conversation),
``seq`` (the event order), ``kind``, ``role`` and ``text``. The event kinds are:

``message``     creates a message, either complete or as the start of a stream
``delta``       appends streamed text to the message
``edit``        replaces the message text
``regenerate``  discards the response and starts a new one
``delete``      deletes the message; late-arriving deltas don't restore it
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    lit,
)

from crewledger.llm.chat_template import Turn, render
from crewledger.llm.frames import map_partition_rows

RESET_EVENT_KINDS = ("message", "edit", "regenerate")
EVENT_KINDS = (*RESET_EVENT_KINDS, "delta", "delete")

TRANSCRIPT_FIELDS = (
    "conv_id bigint, part bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


def replay_message_events(events: Iterable[tuple]) -> Turn | None:
    """Replay one message's ordered events and return its final state, or None if it is deleted.

    The last three fields of each event must be kind, role and text.
    """
    role, chunks, deleted = "", [], False
    for (*_, kind, new_role, text), _ in groupby(events):
        role = new_role or role
        if kind in RESET_EVENT_KINDS:
            chunks, deleted = [text], False
        elif kind == "delta":
            chunks.append(text)
        else:
            deleted = True
    return None if deleted else Turn(role, "".join(chunks))


def _render_transcripts(events: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, part), part_events in groupby(events, itemgetter(0, 1)):
        messages = (
            replay_message_events(group)
            for _, group in groupby(part_events, itemgetter(2))
        )
        if turns := [turn for turn in messages if turn]:
            yield conv_id, part, len(turns), *render(turns)


def format_conversations(events: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Replay an event log and render the final messages as transcripts, using a single shuffle.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and the ``loss_spans`` of the assistant's
    messages. A conversation numbered from 0 produces one row unless it exceeds
    ``messages_per_part``. Longer conversations are split into parts processed by separate tasks;
    concatenating their texts in ``part`` order gives the full transcript.

    Duplicate events are applied once. Ties on ``seq`` are broken by ``EVENT_KINDS`` order, then by
    role and text. Null ``seq`` and ``message_no`` values sort last, and rows with a null
    ``conv_id`` form one conversation. Null text is treated as empty. A message takes the last
    non-empty role in its events, defaulting to an empty string. Events with a null or unknown kind
    are ignored, as are extra columns. An empty log, or a conversation whose messages are all
    deleted, produces no rows.
    """
    message_no = col("message_no").cast("long")
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        col("conv_id").cast("long"),
        call_function("div", message_no, lit(messages_per_part)).alias("part"),
        message_no,
        "seq",
        "kind",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    sorted_events = valid_events.repartition("conv_id", "part").sortWithinPartitions(
        *map(asc_nulls_last, ("conv_id", "part", "message_no", "seq")),
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        "role",
        "text",
    )
    return map_partition_rows(sorted_events, _render_transcripts, TRANSCRIPT_FIELDS)
