"""Tests for sentence span deduplication against a sequential reference implementation."""

from hypothesis import given
from hypothesis import strategies as st

from crewledger.llm import queries
from crewledger.llm.sentence_spans import (
    SpanConfig,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.support import make_prose, table, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows


def reference_spans(sentences, shape):
    """Return the bounds of the shortest valid spans that start or end at each sentence."""

    def is_span(start, stop):
        n_chars = sum(map(len, sentences[start:stop]))
        is_long_enough = (
            stop - start >= shape.sentences or n_chars >= shape.enough_chars
        )
        return is_long_enough and n_chars >= shape.min_chars

    count, spans = len(sentences), set()
    for i in range(count):
        spans.add(
            next(((i, b) for b in range(i + 1, count + 1) if is_span(i, b)), None)
        )
        spans.add(
            next(((a, i + 1) for a in range(i, -1, -1) if is_span(a, i + 1)), None)
        )
    return sorted(spans - {None})


def reference_dedup(texts, shape=SpanConfig()):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        sentences, removed = split_sentences(text or ""), set()
        normalized = [" ".join(sentence.lower().split()) for sentence in sentences]
        for start, stop in reference_spans(normalized, shape):
            if (span := " ".join(normalized[start:stop])) in seen:
                removed.update(range(start, stop))
            seen.add(span)
        deduped = "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed
        )
        yield doc_id, len(removed), len(text or "") - len(deduped), text and deduped


@given(st.text(alphabet='a .!?\n。")\t'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_detects_sentence_boundaries():
    expected = ['\n He said "3.5 will do!" ', "No\n\n", "好。", "Yes... ", "so"]
    assert split_sentences("".join(expected)) == expected


def test_removes_repeated_three_sentence_spans(spark):
    docs = table(spark, [(2, "X. B. C. D. Y. C. D. Z."), (1, "A. B. C. D. b.  c. D.")])
    result = remove_repeated_spans(
        docs, SpanConfig(sentences=3, min_chars=0, enough_chars=10**6)
    )
    assert sorted(rows(result)) == [
        (1, "A. B. C. D. ", 3, 9),
        (2, "X. Y. C. D. Z.", 3, 9),
    ]


def test_sample_corpus_matches_sequential_reference(spark, corpus_dir, corpus_texts):
    expected = list(reference_dedup(corpus_texts))
    assert 0.05 < sum(row[1] > 0 for row in expected) / len(expected) < 0.5
    assert_same_rows(rows(queries.span_dedup(spark, corpus_dir)), expected)


def test_handles_edge_case_rows_and_widely_shared_passage(spark, many_partitions):
    shared = make_prose("shared", 7)
    unique = make_prose("own")
    long = make_prose("long", 8000)
    cases = [
        (-5, f"{shared}\nFirst.", f"{shared}\nFirst."),
        (-5, f"{shared}\nFirst.", f"{shared}\nFirst."),
        (-5, f"Tied.\n{shared}", f"Tied.\n{shared}"),
        (None, f"{unique} {shared.upper()}", f"{unique} "),
        (None, None, None),
        (1, None, None),
        (2, "", ""),
        (3, "Yes. No. Why?", "Yes. No. Why?"),
        (4, "Yes. No. Why?", "Yes. No. Why?"),
        (5, f"{long} {shared}", f"{long} "),
        (6, long, ""),
        *(
            (n, f"{make_prose(n)}\n{shared}\n{n}", f"{make_prose(n)}\n{n}")
            for n in range(10, 90)
        ),
    ]
    docs = add_conflicting_columns(
        table(spark, cases), "removed_chars", "_positions", "spans"
    )

    result = remove_repeated_spans(docs)

    assert set(result.columns) == {*docs.columns, "removed_sentences"}
    assert_same_rows(
        rows(result.select("doc_id", "text", "removed_chars", "_positions")),
        [
            (n, after, len(before or "") - len(after or ""), "mine")
            for n, before, after in cases
        ],
    )


def test_handles_empty_input(spark):
    assert rows(remove_repeated_spans(table(spark, []))) == []
