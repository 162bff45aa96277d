"""Passage-level deduplication using sliding windows (spans) of sentences.

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and every
sentence covered by a duplicate span is removed (Raffel et al., 2020, section 2.2).

The first document for each span is found by aggregation, so even a hot span shared by a third of
the corpus is partially aggregated before the shuffle; adaptive query execution handles the skew in
the join back. Spans are shuffled as 64-bit hashes, and the texts are shuffled once, to join them
with the list of spans to remove.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, posexplode, when, xxhash64

from crewledger.llm.batches import lengths_to_offsets
from crewledger.llm.frames import (
    select_id_and_text,
    unique_column_name,
    with_computed_columns,
    with_text_derived_columns,
)
from crewledger.operators.joins import join_aggregate
from crewledger.session import materialize

# A newline, a full-width terminator, or a terminator with optional closing quotes and whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’)\]]*\s+)""")


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate to the input."""
    ends = [
        match.end()
        for match in _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
    ]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def _signed_hash(sentences: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(sentences).encode()) - (1 << 63)


@dataclass(frozen=True)
class SpanConfig:
    """Span sizing: ``sentences`` consecutive sentences, adjusted by two length thresholds.

    A span is extended to at least ``min_chars`` characters, since short ones like "Yes. No. Why?"
    repeat by chance. It ends early at ``enough_chars``, so that duplicate passages of very long
    sentences are also detected.
    """

    sentences: int = 3
    min_chars: int = 90
    enough_chars: int = 130

    def _stops(self, lengths: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(lengths)
        count_stops = np.arange(len(lengths)) + self.sentences
        min_chars_stops = np.searchsorted(offsets, offsets[:-1] + self.min_chars)
        early_stops = np.searchsorted(offsets, offsets[:-1] + self.enough_chars)
        return np.maximum(min_chars_stops, np.minimum(count_stops, early_stops))

    def spans(self, sentences: list[str]) -> list[tuple[int, int, int]]:
        """Return ``(start, stop, hash)`` for the spans starting or ending at each sentence.

        Spans are in text order. Case and whitespace are normalized first.
        """
        normalized = [" ".join(sentence.lower().split()) for sentence in sentences]
        count = len(normalized)
        lengths = np.fromiter(map(len, normalized), np.int64, len(normalized))
        forward = enumerate(self._stops(lengths).tolist())
        backward = enumerate(self._stops(lengths[::-1]).tolist())
        ranges = {(start, stop) for start, stop in forward if stop <= count}
        ranges |= {
            (count - stop, count - start) for start, stop in backward if stop <= count
        }
        return [
            (start, stop, _signed_hash(normalized[start:stop]))
            for start, stop in sorted(ranges)
        ]


def _find_repeated_spans(docs: DataFrame, shape: SpanConfig) -> DataFrame:
    """Return the ``positions`` of duplicate spans for each ``row_key`` that has any."""

    def hash_spans(text: str) -> tuple[list[int | None]]:
        # Duplicates within a document need no join and are marked with a null.
        hashes, seen = [], set()
        for *_, span_hash in shape.spans(split_sentences(text)):
            hashes.append(None if span_hash in seen else span_hash)
            seen.add(span_hash)
        return (hashes,)

    hashed_df = with_text_derived_columns(docs, hash_spans, "spans array<bigint>")
    row_key = xxhash64("doc_id", "text").alias("row_key")
    spans_df = materialize(hashed_df.select("doc_id", row_key, "spans")).select(
        "doc_id", "row_key", posexplode("spans").alias("position", "span")
    )
    is_intra_doc_dup = col("span").isNull()
    first_docs_df = (
        spans_df.filter(~is_intra_doc_dup)
        .groupBy("span")
        .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    cross_doc_dups_df = join_aggregate(
        spans_df.filter(~is_intra_doc_dup), first_docs_df, ["span"]
    ).filter(~col("doc_id").eqNullSafe(col("first_doc_id")))
    duplicates_df = cross_doc_dups_df.drop("first_doc_id").unionByName(
        spans_df.filter(is_intra_doc_dup)
    )
    return duplicates_df.groupBy("row_key").agg(
        collect_set("position").alias("positions")
    )


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``removed_sentences`` and ``removed_chars``.

    The first occurrence of a span is kept: the earliest position in the document with the smallest
    ``doc_id``. All other text is unchanged. No rows are dropped, so a fully duplicated document
    ends up with an empty text.

    Texts that are null, empty or shorter than one span are unchanged. Rows with equal ids are not
    deduplicated against each other, so duplicate rows get the same result. Null ids sort last and
    are treated as equal. An empty input returns an empty result. Other columns are preserved,
    unless they share a name with an added column.
    """

    def remove_spans(
        text: str | None, positions: list[int] | None
    ) -> tuple[str | None, int, int]:
        if not positions:
            return None, 0, 0
        sentences = split_sentences(text)
        spans = shape.spans(sentences)
        keep_mask = np.ones(len(sentences), bool)
        for start, stop, _ in (spans[position] for position in positions):
            keep_mask[start:stop] = False
        deduped_text = "".join(compress(sentences, keep_mask))
        return deduped_text, int((~keep_mask).sum()), len(text) - len(deduped_text)

    key_col, positions_col, deduped_col = (
        unique_column_name(docs, name) for name in ("key", "positions", "rest")
    )
    duplicates_df = _find_repeated_spans(select_id_and_text(docs), shape).toDF(
        key_col, positions_col
    )
    keyed_df = docs.withColumn(key_col, xxhash64(col("doc_id").cast("long"), "text"))
    deduped_df = with_computed_columns(
        join_aggregate(keyed_df, duplicates_df, [key_col], "left"),
        remove_spans,
        f"{deduped_col} string, removed_sentences bigint, removed_chars bigint",
        when(col(positions_col).isNotNull(), col("text")),
        col(positions_col),
    )
    return deduped_df.withColumn("text", coalesce(deduped_col, "text")).drop(
        key_col, positions_col, deduped_col
    )
