"""Tests for quality rules, rule ordering and short-circuiting. Low-quality texts are corrupted on purpose."""

import time

import numpy as np

from crewledger.llm import queries, statements
from crewledger.llm.quality_cascade import (
    DEFAULT_RULES,
    TextMetrics,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from tests.llm.support import (
    assert_matches_sql,
    column_types,
    make_prose,
    table,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, rows

CLEAN_TEXT = make_prose(0)
LOW_QUALITY_TEXTS = {
    "too_few_words": make_prose(1, 2),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\nmenu\nmenu\n".join(make_prose(n, 1) for n in range(12)),
    "many_symbols": CLEAN_TEXT.replace(".", "###"),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "mostly_digits": " ".join(f"n{1000 + n}" for n in range(60)),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_real_words": CLEAN_TEXT.replace(" ", " -- "),
}


def test_metrics_match_hand_computed_values():
    metrics = TextMetrics(text="a b c d\n \na b c d\n \n#ș\xa0<x>\ta b c\na b c d ")
    names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert [metrics[name] for name in names] == [16, 21, 3, 4, 1, 15]
    assert TextMetrics(text="x x x x")["n_repeat_words"] == 4


def test_each_rule_rejects_only_its_target_text():
    for expected_rule, text in [*LOW_QUALITY_TEXTS.items(), (None, CLEAN_TEXT)]:
        failed_rules = {
            name
            for name, rejects in DEFAULT_RULES.items()
            if rejects(TextMetrics(text=text))
        }
        assert failed_rules == {expected_rule} - {None}


def test_rule_computes_only_required_metrics():
    metrics = TextMetrics(text="short")
    assert DEFAULT_RULES["too_few_words"](metrics)
    assert set(metrics) == {"text", "utf8", "words", "n_words"}


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    names = ["dear", "cheap", "echo", "rare", "idle"]
    seconds = np.tile([50.0, 1.0, 1.5, 2.0, 0.1], (4, 1))
    rejects = np.array(
        [[1, 1, 1, 0, 0], [1, 1, 1, 0, 0], [1, 0, 0, 1, 0], [0, 0, 0, 0, 0]], bool
    )

    plan = order_rules(names, seconds, rejects)

    assert [step.name for step in plan] == ["cheap", "rare", "idle", "echo", "dear"]
    assert plan[:2] == [("cheap", 1.0, 0.5), ("rare", 2.0, 0.5)]


def test_fast_rule_short_circuits_slow_rule(spark, tmp_path):
    def slow_rule(doc):
        time.sleep(0.02)
        (tmp_path / doc["text"]).touch()
        return doc["text"] != "0"

    rules = {"slow": slow_rule, "quick": lambda doc: int(doc["text"]) >= 5}
    docs_df = table(spark, [(n, str(n)) for n in range(400)])

    assert [step.name for step in plan_cascade(docs_df, rules, 10)] == ["quick", "slow"]
    result_df = apply_quality_rules(docs_df, rules, sample_size=10)
    assert dict(rows(result_df.groupBy("rejected_by").count())) == {
        None: 1,
        "slow": 4,
        "quick": 395,
    }
    assert len(list(tmp_path.iterdir())) <= 15


def test_sample_matches_reference_sql(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert column_types(result_df) == (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    )
    assert_matches_sql(result_df, statements.QUALITY_VERDICTS, corpus_dir)


def test_handles_edge_case_rows(spark):
    long_text = make_prose(2, 20_000)
    cases = [
        (1, None, False),
        (2, "", False),
        (None, CLEAN_TEXT, True),
        *[(3, CLEAN_TEXT, True)] * 2,
    ]
    cases += [(4, long_text, True), (5, long_text + " la" * 200_000, False)]
    docs_df = add_conflicting_columns(
        table(spark, cases), "kept", "n_words", "seconds", "rejected_by"
    )

    result_df = apply_quality_rules(docs_df, report=["n_words"])

    assert result_df.columns == docs_df.columns
    assert_same_rows(
        rows(result_df.select("doc_id", "n_words", "kept", "seconds")),
        [
            (doc_id, len((text or "").split()), is_kept, "mine")
            for doc_id, text, is_kept in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_quality_rules(table(spark, []))) == []
