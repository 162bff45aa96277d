"""Edge-case tests for each pipeline stage in isolation. All documents and passwords are synthetic."""

import pytest

import corpus_pipeline
from crewledger.llm import frames
from crewledger.llm.tables import SCHEMAS
from crewledger.session import materialize
from tests.llm.support import (
    column_types,
    make_prose,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.frames import assert_same_rows, rows

BLANK_DOCS = [(1, None, "en", "web", 0), (2, "", "en", "web", 0), (None,) * 5]
REGULAR_DOCS = [
    (3, make_prose(3), None, None, None),
    (None, make_prose("no id"), "en", "web", 7),
    (4, make_prose("long", 6000), "en", "books", 7),
]
DUPLICATE_DOC = (5, make_prose(5), "en", "web", 7)
TIED_FIRST = (6, make_prose(6), "de", "web", 7)
TIED_SECOND = (6, make_prose(6), "fr", "web", 7)
NEAR_DUPLICATE_DOC = (7, f"{make_prose(3)} More.", "en", "web", 7)
DOC_WITH_SECRET = (None, f"{make_prose(8)} password: madeup123", None, "web", None)
DOCS_WITHOUT_SECRETS = [
    *REGULAR_DOCS,
    *[DUPLICATE_DOC] * 3,
    TIED_SECOND,
    TIED_FIRST,
    NEAR_DUPLICATE_DOC,
]
EDGE_CASE_DOCS = [*BLANK_DOCS, *DOCS_WITHOUT_SECRETS, DOC_WITH_SECRET, DOC_WITH_SECRET]

CONFLICTING_COLUMNS = [
    "kept",
    "rejected_by",
    "component_id",
    "redacted",
    "rate",
    "n_tokens",
    "bucket",
    "slot",
]


def documents(spark, records):
    docs_df = table(spark, records, SCHEMAS["documents"])
    return materialize(add_conflicting_columns(docs_df, *CONFLICTING_COLUMNS))


def assert_documents(result_df, expected):
    assert column_types(result_df) == SCHEMAS["documents"]
    assert_same_rows(rows(result_df), expected)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("unlabelled"), labels=[])


@pytest.fixture(params=["broadcast", "filtered"])
def either_join(request, monkeypatch):
    if request.param == "filtered":
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)


def test_quality_filter_drops_only_blank_texts(spark, odd, unlabelled):
    filtered_df = corpus_pipeline.filter_by_quality(spark, odd, unlabelled)
    assert_documents(
        filtered_df, [*DOCS_WITHOUT_SECRETS, DOC_WITH_SECRET, DOC_WITH_SECRET]
    )


def test_deduplication_keeps_one_row_for_duplicates_near_duplicates_and_ties(
    spark, odd, unlabelled, either_join
):
    deduped_df = corpus_pipeline.drop_near_copies(spark, odd, unlabelled)
    assert_documents(
        deduped_df,
        [
            *BLANK_DOCS,
            *REGULAR_DOCS,
            DUPLICATE_DOC,
            TIED_FIRST,
            DOC_WITH_SECRET,
            DOC_WITH_SECRET,
        ],
    )


def test_redaction_changes_only_texts_with_secrets(spark, odd, unlabelled):
    text = f"{make_prose(8)} [REDACTED]"
    redacted_doc = (None, text, None, "web", len(text))
    redacted_df = corpus_pipeline.remove_secrets(spark, odd, unlabelled)
    assert_documents(
        redacted_df, [*BLANK_DOCS, *DOCS_WITHOUT_SECRETS, redacted_doc, redacted_doc]
    )


def test_mixing_without_labels_keeps_every_row(spark, odd, unlabelled):
    assert_documents(
        corpus_pipeline.mix_domains(spark, odd, unlabelled), EDGE_CASE_DOCS
    )


def test_mixing_drops_spam_domain_and_keeps_edge_case_rows(
    spark, tmp_path, either_join
):
    clean = [(n, make_prose(n), "en", "web", 7) for n in range(100, 220)]
    spam = [
        (n, f"{make_prose(n)} buy cheap pills now", "en", "web", 7)
        for n in range(300, 330)
    ]
    labels = [
        *((row[0], 1, 0) for row in clean),
        *((row[0], 0, 0) for row in spam),
        (None,) * 3,
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_DOCS, *clean, *spam, spam[0], (None, *spam[1][1:])]
    )

    mixed_df = corpus_pipeline.mix_domains(
        spark, docs_df, write_corpus(spark, tmp_path, labels=labels)
    )

    assert_documents(
        mixed_df.filter("text != ''"),
        [*DOCS_WITHOUT_SECRETS, DOC_WITH_SECRET, DOC_WITH_SECRET, *clean],
    )


def test_packing_assigns_every_token_to_exactly_one_slot(
    spark, odd, unlabelled, plain_ids
):
    sequences = corpus_pipeline.pack_into_batches(spark, odd, unlabelled).collect()

    lengths = [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text, *_ in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        [(row.doc_id, row.token_start, row.n_tokens) for row in sequences],
        [
            (doc_id, start, min(4096, size - start))
            for doc_id, size in lengths
            for start in range(0, size, 4096)
        ],
    )
    assert (
        len({(row.batch_id, row.slot) for row in sequences})
        == len(sequences)
        > len(EDGE_CASE_DOCS)
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_with_extra_columns_returns_no_rows(
    spark, unlabelled, tokenizer_dir, stage
):
    assert rows(stage(spark, documents(spark, []), unlabelled)) == []
