"""Fast, exact batch tokenization with a ``tokenizers`` vocabulary.

Byte-level BPE never merges across pre-tokenizer boundaries. Texts are therefore pre-split at
positions that are boundaries in any context, the library encodes each distinct piece once, and the
token ids are gathered with NumPy. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crewledger.llm.batches import CHUNK_BYTES, lengths_to_offsets, chunk_text_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 32 << 20
_PIECES_PER_CALL = 256

# Leading bytes of all UTF-8 whitespace characters, plus "<", which starts special tokens.
_UNSAFE_BYTES_AFTER_SPLIT = np.isin(
    np.arange(256), [*range(0x21), 0x3C, 0xC2, 0xE1, 0xE2, 0xE3]
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors, by default from ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def _supports_presplit(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _presplit_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the flattened pieces and each text's offset into them."""
    _, offset_buffer, data_buffer = texts.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    byte_offsets = byte_offsets - byte_offsets[0]

    split_mask = np.zeros(len(data) + 1, bool)
    is_safe = ~_UNSAFE_BYTES_AFTER_SPLIT[data]
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    split_mask[:-2] |= (data[:-1] == ord(" ")) & is_safe[1:]
    split_mask[1:-1] |= is_lowercase[:-1] & is_punct[1:]
    split_mask[2:-1] |= (
        (is_lowercase | is_punct)[:-2] & (data[1:-1] == ord("\n")) & is_safe[2:]
    )
    split_mask[byte_offsets] = True

    piece_starts = np.flatnonzero(split_mask)
    buffers = [None, pa.py_buffer(piece_starts), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(piece_starts) - 1, buffers)
    return pieces, np.searchsorted(piece_starts, byte_offsets)


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _supports_presplit(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        max_token_id = max(vocabulary.values())
        self._id_type = np.uint16 if max_token_id < 1 << 16 else np.uint32
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max_token_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array(
            [], pa.large_list(pa.from_numpy_dtype(self._id_type))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self._cuts:
            pieces, text_offsets = _presplit_texts(texts)
            dict_encoded = pieces.dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            text_offsets = np.arange(len(texts) + 1)
            ids = pa.array(
                [self._ids([text]) for text in texts.to_pylist()], self._known_ids.type
            )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _ids(self, pieces: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([pieces], **options)[0].ids

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        indices = (
            pc.index_in(pieces, self._known_pieces).fill_null(-1).to_numpy().copy()
        )
        new_pieces = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._known_pieces) + np.arange(len(new_pieces))
        known_ids = pa.concat_arrays([self._known_ids, self._encode_pieces(new_pieces)])
        if (
            known_ids.nbytes + self._known_pieces.nbytes + new_pieces.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_ids = known_ids
        return known_ids.take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(strings), _PIECES_PER_CALL)
        id_batches = (
            self._ids(strings[start : start + _PIECES_PER_CALL])
            for start in batch_starts
        )
        ids = np.fromiter(chain.from_iterable(id_batches), self._id_type)
        piece_starts = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_starts
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def encode_chunks(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield a partition's rows in chunks, each with its token ids and per-text offsets."""
    encoder = None
    # Use half-size chunks to leave memory for the encoder and its piece cache.
    for chunk in chunk_text_batches(batches, CHUNK_BYTES // 2):
        encoder = encoder or BatchEncoder(tokenizer.value)
        yield chunk, *encoder.encode(chunk["text"])
