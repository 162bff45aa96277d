"""Executor-side helpers for chunking, tokenizing and hashing Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 15 times as much memory as the input text.
CHUNK_BYTES = 8 << 20

_ROWS_PER_SLICE = 512


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into balanced, contiguous ranges that exceed ``limit`` by less than one item."""
    offsets = lengths_to_offsets(sizes)
    n_ranges = max(1, -(-offsets[-1] // limit))
    starts = np.searchsorted(
        offsets[:-1], np.arange(n_ranges) * (offsets[-1] / n_ranges)
    )
    return pairwise(np.unique([*starts, len(sizes)]).tolist())


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` of ``text``, without splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, chunk_bytes):
            yield batch.slice(start, stop - start)
            # Otherwise Arrow's pool retains memory that NumPy can't reuse until the worker exits.
            pa.default_memory_pool().release_unused()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting one slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from zip(*batch.slice(start, _ROWS_PER_SLICE).to_pydict().values())


def rows_to_batches(
    rows: Iterator[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group row tuples into small Arrow record batches."""
    while chunk := list(islice(rows, _ROWS_PER_SLICE)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for keys not in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return values[indices] * (sorted_keys[indices] == keys)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
