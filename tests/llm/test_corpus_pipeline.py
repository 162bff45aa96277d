"""End-to-end tests for the five-stage pipeline. All documents, secrets and insults are synthetic."""

import pytest

import corpus_pipeline
from crewledger.llm.tables import SCHEMAS
from tests.llm.support import (
    column_types,
    make_prose,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.frames import assert_same_rows, rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_consumes_previous_stage_output(
    spark, store, plain_ids, tmp_path, monkeypatch
):
    clean = {n: make_prose(n) for n in range(100, 160)}
    toxic = {n: f"{make_prose(n)} you daft dull oaf" for n in range(200, 230)}
    texts = [
        *clean.items(),
        *toxic.items(),
        (None, make_prose("no id")),
        (9, make_prose("long", 3000)),
    ]
    low_quality = [(1, None), (2, ""), (3, make_prose(3).upper())]
    duplicates = [(300, clean[100]), (301, f"{clean[101]} More."), (102, clean[102])]
    secret_doc = (4, f"{make_prose(4)} password = madeup123")
    records = [
        (*row, None, "web", len(row[1] or ""))
        for row in [*texts, *low_quality, *duplicates, secret_doc]
    ]
    docs_df = table(spark, records, SCHEMAS["documents"])
    conflicting_df = add_conflicting_columns(
        docs_df, "kept", "redacted", "component_id", "rate"
    )
    conflicting_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1, int(n in toxic)) for n in [*clean, *toxic] if n % 4]
    data_dir = write_corpus(
        spark, tmp_path, labels=[*labels, (3, 0, 0), (9, None, None)]
    )

    batches_df = corpus_pipeline.run(spark, data_dir, store.root)

    def read_stage_output(stage):
        assert column_types(store.read(stage)) == SCHEMAS["documents"]
        stage_rows = store.read(stage).collect()
        assert all(row.n_chars == len(row.text) for row in stage_rows)
        return [row[:2] for row in stage_rows]

    redacted_doc = (4, f"{make_prose(4)} [REDACTED]")
    assert_same_rows(
        read_stage_output("quality_rules"), [*texts, *duplicates, secret_doc]
    )
    assert_same_rows(read_stage_output("jaccard_join"), [*texts, secret_doc])
    assert_same_rows(read_stage_output("secret_scans"), [*texts, redacted_doc])
    mixed = dict(read_stage_output("mixing"))
    assert mixed.keys() - toxic.keys() == {*clean, None, 4, 9}
    assert len(mixed.keys() & toxic.keys()) < 10
    assert dict(rows(batches_df.groupBy("doc_id").sum("n_tokens"))) == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in mixed.items()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGE_NAMES]
    )
    assert_same_rows(
        rows(corpus_pipeline.run(spark, data_dir, store.root)), rows(batches_df)
    )


def test_empty_input_returns_no_rows(spark, tokenizer_dir, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[])
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
