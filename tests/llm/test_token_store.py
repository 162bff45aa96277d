"""Round-trip tests for Elias-Fano coding, batch tokenization and the token store."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewledger.llm import queries, tokenizing
from crewledger.llm.elias_fano import EliasFano, encode
from crewledger.llm.token_store import read_token_store, write_token_store
from tests.llm.support import column_types, make_prose, table, add_conflicting_columns
from tests.support.frames import rows

FRAGMENTS = [
    *"  \n\n\t\r.,'s!ș漢🌴<1\xa0\x85\u2003\u3000\x1c\x00",
    "the",
    "'ll",
    "<|endoftext|>",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return tokenizing.BatchEncoder(
        (tokenizer_dir / tokenizing.DEFAULT_VOCABULARY).read_text()
    )


def encode_to_lists(encoder, batch):
    ids, offsets = encoder.encode(pa.array(["cut off", *batch], pa.large_string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def stored(result):
    return [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in sorted(result.collect(), key=lambda row: row.start)
    ]


def reference_token_layout(records, plain_ids):
    start = 0
    for doc_id, text in records:
        ids = [*plain_ids(text), 0]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    assert EliasFano(encode(values)).select(0, len(values)).tolist() == values


@pytest.mark.parametrize("mean_gap", [1, 7, 1500])
def test_elias_fano_supports_random_access_in_near_optimal_space(mean_gap):
    values = np.random.default_rng(0).geometric(1 / mean_gap, 1000).cumsum()
    encoded = encode(values)
    sequence = EliasFano(encoded)

    assert [sequence.select(n, n + 1)[0] for n in range(1000)] == values.tolist()
    assert sequence.select(127, 385).tolist() == values[127:385].tolist()
    assert 8 * len(encoded) / 1000 < np.log2(values[-1] / 1000) + 2.4
    with pytest.raises(IndexError):
        sequence.select(999, 1001)


def test_elias_fano_rejects_decreasing_sequence():
    with pytest.raises(ValueError, match="decrease"):
        encode([2, 1])


@settings(deadline=None, database=None, max_examples=400)
@given(texts)
def test_splitting_texts_preserves_token_ids(encoder, plain_ids, batch):
    assert encode_to_lists(encoder, batch) == list(map(plain_ids, batch))


def test_full_cache_preserves_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    for text in (make_prose(1), make_prose(2), make_prose(1)):
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text()
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(make_prose(3), add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(
        tokenizing.BatchEncoder(tokenizer_json), [make_prose(3), None]
    ) == [expected, []]


def test_sample_corpus_round_trips_with_compact_index(
    spark, corpus_dir, corpus_texts, plain_ids, tmp_path
):
    result = queries.token_ids(spark, corpus_dir, str(tmp_path))

    assert (
        column_types(result)
        == "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    assert sorted(rows(result)) == [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in reference_token_layout(
            sorted(corpus_texts.items()), plain_ids
        )
    ]
    segments = pq.read_table(tmp_path / "segments").to_pydict()
    assert sum(map(len, segments["boundaries"] + segments["doc_ids"])) < 2.2 * len(
        corpus_texts
    )


def test_edge_case_rows_round_trip_across_shards_and_segments(
    spark, many_partitions, plain_ids, tmp_path
):
    sorted_records = [
        (-(2**63), "Lowest!"),
        (0, None),
        (1, ""),
        (2, "! ! holds the end id"),
        (3, "Same id, first."),
        *[(3, "Same id, second.")] * 2,
        (4, make_prose(4, 9000)),
        *((n, make_prose(n, 1)) for n in range(10, 900, 3)),
        (2**63 - 1, "<|endoftext|> 🌴"),
        (None, None),
        (None, "No id."),
    ]
    docs = add_conflicting_columns(
        table(spark, sorted_records[::-1]), "shard", "start", "ids"
    )
    write_token_store(docs, str(tmp_path), segment_tokens=200, shard_bytes=50_000)

    expected = list(reference_token_layout(sorted_records, plain_ids))
    assert stored(read_token_store(spark, str(tmp_path))) == expected
    assert stored(read_token_store(spark, str(tmp_path), (3, 17))) == expected[4:11]
    assert len(pq.read_table(tmp_path / "shards")) > 4


def test_single_segment_supports_full_int64_doc_id_range(spark, plain_ids, tmp_path):
    sorted_records = [(-(2**63), "a"), (2**63 - 1, "b"), (None, "c")]
    write_token_store(table(spark, sorted_records), str(tmp_path))
    expected = list(reference_token_layout(sorted_records, plain_ids))
    assert stored(read_token_store(spark, str(tmp_path))) == expected


def test_handles_empty_input(spark, tokenizer_dir, tmp_path):
    write_token_store(table(spark, []), str(tmp_path))
    assert rows(read_token_store(spark, str(tmp_path))) == []
