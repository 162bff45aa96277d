"""Tests for credential detection and linking. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm import queries
from crewledger.llm.secret_linking import (
    SECRET,
    find_candidates,
    link_credential_parts,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import column_types, table, add_conflicting_columns, write_corpus
from tests.support.frames import assert_same_rows, rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_TOKEN = "mAdeUp7Qx2Lk9Zr4Tn8Vw1Yb"
FRAGMENTS = [
    *" :=\"'\n-ș🌴",
    *"TOKEN ToKen api_key apiKey passwd ſecret secret user host".split(),
    *["AKIA", "x", "0a1b2c3d4e5f", "MADEUP00"],
    *["pwd=", "\n\n", HIGH_ENTROPY_TOKEN, "db://me:", "@db.example.org"],
]
noisy_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_strong_spans(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [
        (kind, *match.span())
        for kind, match in sorted(matches, key=lambda x: x[1].start())
    ]


def get_reported_secrets(text, max_distance=300):
    spans = link_credential_parts(find_candidates(text), max_distance)
    return [(span.detector.kind, text[span.start : span.end]) for span, _ in spans]


@settings(deadline=None, database=None, max_examples=500)
@given(noisy_texts, st.integers(0, 30))
def test_interval_join_matches_brute_force(text, max_distance):
    candidates = find_candidates(text)

    def is_linked(span):
        return any(
            (span.detector.part == SECRET) != (other.detector.part == SECRET)
            and span.scope == other.scope
            and max(span.start, other.start) - min(span.end, other.end) <= max_distance
            for other in candidates
        )

    def is_inside_strong_span(span):
        strong_spans = (other for other in candidates if other.detector.strong)
        return any(
            other.start <= span.start <= span.end <= other.end for other in strong_spans
        )

    assert list(link_credential_parts(candidates, max_distance)) == [
        (span, is_linked(span))
        for span in candidates
        if span.detector.strong or (is_linked(span) and not is_inside_strong_span(span))
    ]


def test_weak_candidates_are_reported_only_when_linked():
    for text in (
        "user = ada",
        "pwd=hunter2",
        HIGH_ENTROPY_TOKEN,
        "see https://example.org, user: ada",
    ):
        assert get_reported_secrets(text) == []
    assert get_reported_secrets("user = ada\npwd=hunter2") == [
        ("account", "ada"),
        ("passphrase", "hunter2"),
    ]
    assert get_reported_secrets(f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}") == [
        ("access", FAKE_ACCESS_KEY),
        ("random", HIGH_ENTROPY_TOKEN),
    ]
    assert get_reported_secrets("db://ada:s3cr3t@db.example.org:5432/main") == [
        ("url_password", "s3cr3t"),
        ("url", "db.example.org:5432"),
    ]


def test_does_not_link_across_scopes_or_beyond_max_distance():
    for separator in ("\n\n", "\r\n \r\n", "\n[other]\n", "\n---\n", " " * 297):
        assert get_reported_secrets(f"user=ada{separator}pwd=hunter2") == []
    assert len(get_reported_secrets(f"user=ada{' ' * 296}pwd=hunter2")) == 2


def test_strong_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(FRAGMENTS + FRAGMENTS[:3] * 3, k=300)) for _ in range(300)
    ]
    texts += [
        None,
        "token:token:abcdefgh",
        f"🌴 secret={'ab12' * 6} {FAKE_ACCESS_KEY}{'1' * 24}",
    ]

    result = queries.secret_scan(
        spark, write_corpus(spark, tmp_path, documents=enumerate(texts))
    )

    assert column_types(result).startswith(
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    )
    actual = result.collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = reference_strong_spans(texts[row.doc_id] or "")
        labels, kinds = [":".join(map(str, span)) for span in spans], [
            span[0] for span in spans
        ]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels


def test_scans_and_redacts_edge_case_rows(spark):
    cases = [
        (1, None, 0, None),
        (2, "", 0, None),
        (None, f'🌴 token = "{"ab12" * 8}" end', 2, '🌴 [REDACTED]" end'),
        *[(3, "host=db pwd=hunter2", 2, "host=[REDACTED] pwd=[REDACTED]")] * 2,
        (
            4,
            "user=a pwd=1234 " * 20_000,
            40_000,
            "user=[REDACTED] pwd=[REDACTED] " * 20_000,
        ),
        (5, "a" * 9 + "Z" * 500_000, 0, None),
    ]
    docs = add_conflicting_columns(table(spark, cases), "findings", "redacted")

    result = redact_secrets(scan_secrets(docs))

    assert result.columns == docs.columns
    actual = [
        (row.doc_id, row.text, len(row.findings), row.redacted)
        for row in result.collect()
    ]
    assert_same_rows(actual, cases)


def test_handles_empty_input(spark):
    assert rows(redact_secrets(scan_secrets(table(spark, [])))) == []
