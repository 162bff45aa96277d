"""Shingling and parity sketches: the executor-side computations of the Jaccard similarity join.

In a parity sketch, each shingle flips the bit at its hash. Shingles common to two sets cancel out,
so the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
difference (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014). The sketch is used in two ways. XOR-folded to a few bits per shingle, it filters
candidate pairs. Partitioned by the leading hash bits, it provides join keys: each partition's
signature is the XOR of its set bit positions. A symmetric difference of size d changes at most d
partitions, so at least one of any d + 1 partitions must match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crewledger.llm.batches import hash_strings, splitmix64, split_words

# Size bands end at 128, 512, 2048, ... shingles. A band's partition count equals its maximum size.
_FIRST_BAND_BITS = 7
_BITS_PER_BAND = 2
# Minimum bits per shingle in a folded sketch, whose length in 64-bit words is a power of two.
_FOLDED_BITS_PER_SHINGLE = 3


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(0, len(word_hashes) - width + 1) if width else 0
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_shingles]
        )
    return splitmix64(hashes)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _band_bits(size: int) -> int:
    extra_bits = max(0, (size - 1).bit_length() - _FIRST_BAND_BITS)
    return _FIRST_BAND_BITS + -(-extra_bits // _BITS_PER_BAND) * _BITS_PER_BAND


def _partition_signatures(shingles: np.ndarray, band_bits: int) -> np.ndarray:
    partition_ids = shingles >> np.uint64(64 - band_bits)
    starts = np.flatnonzero(
        np.concatenate([[True], partition_ids[1:] != partition_ids[:-1]])
    )
    return (np.bitwise_xor.reduceat(shingles, starts) + np.uint64(band_bits)).view(
        np.int64
    )


def folded_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return the parity sketch of a shingle set, packed into 64-bit words."""
    n_words = 1 << (len(shingles) * _FOLDED_BITS_PER_SHINGLE // 64).bit_length()
    flip_counts = np.bincount(
        shingles.view(np.int64) & (64 * n_words - 1), minlength=64 * n_words
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1, bitorder="little").view("<u8")


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance to each row of ``others``, XOR-folding to the narrower width."""
    n_words = min(len(sketch), others.shape[1])
    folded = np.bitwise_xor.reduce(sketch.reshape(-1, n_words))
    folded_others = np.bitwise_xor.reduce(
        others.reshape(len(others), -1, n_words), axis=1
    )
    return np.bitwise_count(folded_others ^ folded).sum(1, np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts with at least ``percent``% Jaccard similarity on ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "need shingles of at least one word and a percentage from 50 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = split_words(texts)
        width = self.shingle_words
        word_hashes = hash_strings(words.distinct)[words.codes]
        shingle_hashes = _hash_shingles(word_hashes, width)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= width:
                yield _sorted_distinct(shingle_hashes[start : stop - width + 1])
            else:
                yield _hash_shingles(word_hashes[start:stop], stop - start)

    def allowed_difference(self, total_size):
        """Return the maximum symmetric difference of two matching sets with this combined size."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def sketch_parts(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (band, non-empty partition signatures, maximum mismatches) for each band of a set.

        A pair is joined in the size band of its smaller set, so a set just above a band boundary
        belongs to two bands.
        """
        size = len(shingles)
        size_band = _band_bits(size)
        min_band = _band_bits(-(-size * self.percent // 100))
        for band in {size_band, min_band}:
            max_match_size = (
                size * 100 // self.percent if band == size_band else 1 << band
            )
            yield band, _partition_signatures(shingles, band), self.allowed_difference(
                size + max_match_size
            )

    def join_keys(
        self, shingles: np.ndarray, frequency_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield join keys and a mask of those known to be frequent. Matching sets always share a key.

        Uses prefix filtering: all sets order their signatures the same way, rarest first, so each
        needs only one more than its maximum number of mismatches. If two matching sets share no
        signature, both have too few for a full prefix and fall back to the band as their join key.
        """
        for band, keys, max_mismatches in self.sketch_parts(shingles):
            frequencies = frequency_fn(keys)
            prefix = np.argsort(frequencies, kind="stable")[: max_mismatches + 1]
            yield keys[prefix], frequencies[prefix] > 0
            if len(keys) <= max_mismatches:
                yield np.array([band]), np.array([True])

    def candidates(
        self,
        sizes: Sequence[int],
        sketches: Sequence[np.ndarray],
        labels: np.ndarray,
        n_probes: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Pair each of the first ``n_probes`` sets with later candidates that have a different label."""
        sizes = np.array(sizes)
        widths = np.array([len(sketch) for sketch in sketches])
        indices_by_width = [
            np.flatnonzero(widths == width) for width in set(widths.tolist())
        ]
        matrices = [
            np.array([sketches[idx] for idx in group]) for group in indices_by_width
        ]
        for left in range(min(n_probes, len(sizes) - 1)):
            max_diff = self.allowed_difference(sizes + sizes[left])
            eligible = (labels != labels[left]) & (abs(sizes - sizes[left]) <= max_diff)
            eligible[:left] = False
            for indices, matrix in zip(indices_by_width, matrices):
                if (mask := eligible[indices]).any():
                    others = indices[mask]
                    is_close = (
                        hamming_distances(sketches[left], matrix[mask])
                        <= max_diff[others]
                    )
                    if is_close.any():
                        yield left, others[is_close]

    def verified_links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, n_probes: int, merge: bool
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify :meth:`candidates` and yield each match's indices, intersection size and union size.

        With ``merge``, each match merges two components by updating ``labels`` in place, so n
        near-duplicates need only n - 1 verifications.
        """
        sizes = list(map(len, sets))
        sketches = list(map(folded_sketch, sets))
        for left, others in self.candidates(sizes, sketches, labels, n_probes):
            for right in (
                other for other in others.tolist() if labels[other] != labels[left]
            ):
                intersection = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                union = sizes[left] + sizes[right] - intersection
                if 100 * intersection >= self.percent * union:
                    if merge:
                        labels[labels == labels[right]] = labels[left]
                    yield left, right, intersection, union
