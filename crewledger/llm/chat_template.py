r"""Render and parse the chat template.

Each turn is rendered as ``### Role: text</turn>`` followed by a newline. Within the text, a
backslash escapes every backslash, every ``#`` that follows another ``#``, and the slash in
``</turn>``. Escaped text therefore never contains a delimiter, and unescaping restores the original
exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from crewledger.llm.frames import map_partition_rows
from crewledger.llm.text_joins import split_by_keys

TRAINED_ROLE = "assistant"

# Any other role is percent-encoded and wrapped in brackets.
_STANDARD_ROLES = ("system", "user", "assistant", "tool")
_TURN_END = "</turn>\n"
_TURN_PATTERN = re.compile(r"### (?:\[([^\]]*)\]|(\w+)): (.*)", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\|#(?<=##)|/(?<=</)(?=turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and template delimiters so the text can be embedded in a turn."""
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered transcript and the code point spans of the assistant's messages."""
    segments, loss_spans, offset = [], [], 0
    for role, text in turns:
        label = (
            role.capitalize()
            if role in _STANDARD_ROLES
            else f"[{quote(role, safe='')}]"
        )
        header, body = f"### {label}: ", escape(text)
        if role == TRAINED_ROLE:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        segments.append(header + body + _TURN_END)
        offset += len(segments[-1])
    return "".join(segments), loss_spans


def parse(transcript: str) -> list[Turn]:
    """Parse a transcript produced by :func:`render` back into turns."""
    *segments, trailing = transcript.split(_TURN_END)
    matches = [_TURN_PATTERN.fullmatch(segment) for segment in segments]
    if trailing or not all(matches):
        raise ValueError("not a transcript in this template")
    return [
        Turn(
            standard_role.lower() if standard_role else unquote(custom_role),
            unescape(body),
        )
        for custom_role, standard_role, body in (match.groups() for match in matches)
    ]


def _checksum_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_spans in conv_parts:
            turns = parse(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            turns_digest.update(
                "".join(f"{role}\n{body}\n" for role, body in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        checksum_fields = turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest()
        yield conv_id, n_turns, *checksum_fields, formatted_chars


def checksum_transcripts(transcripts: DataFrame) -> DataFrame:
    """Parse formatted transcripts and return counts and checksums for each conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_sha256`` covers the unescaped text under the loss mask. Single-part conversations are
    hashed without a shuffle. Hashing is sequential, so each multi-part conversation is streamed
    through one task, which holds only a few parts in memory at a time. ``transcripts`` should be
    a materialized table.
    """

    def compute_checksums(parts: DataFrame) -> DataFrame:
        return map_partition_rows(
            parts.select("conv_id", "text", "loss_spans"),
            _checksum_conversations,
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
            "loss_sha256 string, formatted_chars bigint",
        )

    parts = transcripts.select("conv_id", "part", "text", "loss_spans")
    multi_part_ids = parts.groupBy("conv_id").count().filter(col("count") > 1)
    multi_part, single_part = split_by_keys(parts, multi_part_ids, "conv_id")
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return compute_checksums(single_part).union(compute_checksums(sorted_parts))
