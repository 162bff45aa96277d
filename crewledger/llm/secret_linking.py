"""Secret scanning that links the parts of a credential.

Strong patterns are specific enough to be reported on their own. Weak candidates, such as a user
name, a host or a high-entropy string, are reported only if a complementary part occurs nearby in
the same scope. An identifier or an endpoint requires a secret, and a weak secret requires an
identifier or an endpoint. A scope ends at a blank line, a ``[section]`` header or a ``---`` rule.

Scopes never span documents, so the interval join between parts runs inside the scan and needs no
shuffle. It is a sorted semi-join, which stays O(n log n) even for texts with many candidates.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from crewledger.llm.frames import with_text_derived_columns

DEFAULT_MAX_DISTANCE = 300

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A pattern for one part of a credential. ``group`` is the capture group to report."""

    kind: str
    part: str
    strong: bool
    pattern: re.Pattern
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool
    # Prefilter: the pattern only runs if the lowercased text contains one of these substrings.
    hints: Sequence[str] = ("",)


class Candidate(NamedTuple):
    """A detector match, as the half-open code point range ``[start, end)``."""

    start: int
    end: int
    scope: int
    detector: Detector


def _has_high_entropy(match: re.Match) -> bool:
    value = match[0]
    char_probs = [count / len(value) for count in Counter(value).values()]
    is_mixed = all(
        any(map(check, value)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return is_mixed and -sum(prob * math.log2(prob) for prob in char_probs) >= 3.5


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_PATTERN = r"""[^\s"';,]{4,}"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        strong=True,
        pattern=_compile_ignore_case(
            rf"(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Z0-9+/_.=-]+)"
        ),
        accepts=lambda match: len(match[2]) >= 6,
        hints=("passw", "secret", "token", "apikey", "api_key"),
    ),
    Detector(
        "access", IDENTIFIER, strong=True, pattern=re.compile("AKIA[A-Z0-9]{16,}")
    ),
    Detector("hex", SECRET, strong=True, pattern=re.compile("[0-9a-f][0-9a-f]{23,}")),
    Detector(
        "account",
        IDENTIFIER,
        strong=False,
        pattern=_compile_ignore_case(
            rf"(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)"
        ),
        group=1,
        hints=("user", "login", "client", "account", "keyid", "key_id"),
    ),
    Detector(
        "url_password",
        SECRET,
        strong=False,
        pattern=re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
        group=1,
    ),
    Detector(
        "passphrase",
        SECRET,
        strong=False,
        pattern=_compile_ignore_case(
            rf"(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|key){_ASSIGNMENT_PATTERN}({_VALUE_PATTERN})"
        ),
        group=1,
        hints=("pass", "pwd", "key"),
    ),
    Detector(
        "random",
        SECRET,
        strong=False,
        pattern=re.compile(r"(?<![\w+/.-])[A-Za-z0-9+/_-]{20,}={0,2}", re.ASCII),
        accepts=_has_high_entropy,
    ),
    Detector(
        "url",
        ENDPOINT,
        strong=False,
        pattern=re.compile(r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)"),
        group=1,
    ),
    Detector(
        "host",
        ENDPOINT,
        strong=False,
        pattern=_compile_ignore_case(
            rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]*\w(?::\d+)?)\b(?!://)"
        ),
        group=1,
        hints=("host", "server", "endpoint"),
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)

_SCOPE_END = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]+\][ \t\r]*\n|---[ \t\r]*\n)")


def find_candidates(text: str) -> list[Candidate]:
    """Return each detector's leftmost non-overlapping matches, sorted by start, then detector."""
    lower_text = text.lower()
    matches = [
        (*match.span(detector.group), detector)
        for detector in DETECTORS
        if any(hint in lower_text for hint in detector.hints)
        for match in detector.pattern.finditer(text)
        if detector.accepts(match)
    ]
    scope_ends = (
        [match.start() for match in _SCOPE_END.finditer(text)] if matches else []
    )
    return [
        Candidate(start, end, bisect_right(scope_ends, start), detector)
        for start, end, detector in sorted(matches, key=lambda match: match[0])
    ]


def _make_proximity_check(
    targets: Sequence[Candidate], max_distance: int
) -> Callable[[Candidate], bool]:
    """Build a predicate for whether a candidate is within ``max_distance`` of a target in scope.

    ``targets`` must be sorted by start.
    """
    starts = [(target.scope, target.start) for target in targets]
    max_ends = list(accumulate(((target.scope, target.end) for target in targets), max))

    def is_near(candidate: Candidate) -> bool:
        index = bisect_right(starts, (candidate.scope, candidate.end + max_distance))
        return index > 0 and max_ends[index - 1] >= (
            candidate.scope,
            candidate.start - max_distance,
        )

    return is_near


def link_credential_parts(
    candidates: Sequence[Candidate], max_distance: int
) -> Iterator[tuple[Candidate, bool]]:
    """Yield each candidate to report and whether a complementary part is in ``max_distance``."""
    is_near_secret = _make_proximity_check(
        [c for c in candidates if c.detector.part == SECRET], max_distance
    )
    is_near_non_secret = _make_proximity_check(
        [c for c in candidates if c.detector.part != SECRET], max_distance
    )
    max_strong_end = 0
    for candidate in candidates:
        linked = (
            is_near_non_secret if candidate.detector.part == SECRET else is_near_secret
        )(candidate)
        if candidate.detector.strong:
            max_strong_end = max(max_strong_end, candidate.end)
            yield candidate, linked
        elif linked and candidate.end > max_strong_end:
            yield candidate, linked


def scan_secrets(
    docs: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Add ``findings``: the ``kind``, ``part``, ``start``, ``end`` and ``linked`` of each span.

    Spans are half-open code point ranges, sorted by start and then in ``DETECTORS`` order. Two
    parts are linked if at most ``max_distance`` characters separate them. A weak span fully
    contained in a strong one is redundant and is omitted.

    Each row is scanned independently and in full, regardless of its other columns, so duplicate
    rows are preserved. A null or empty text has no findings, and an empty input returns an empty
    result. An existing ``findings`` column is overwritten.
    """

    def scan(text: str) -> tuple[list[tuple]]:
        findings = link_credential_parts(find_candidates(text), max_distance)
        return (
            [
                (c.detector.kind, c.detector.part, c.start, c.end, linked)
                for c, linked in findings
            ],
        )

    finding_type = "struct<kind: string, part: string, start: bigint, end: bigint, linked: boolean>"
    return with_text_derived_columns(docs, scan, f"findings array<{finding_type}>")


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Add ``redacted``: the text with each ``scan_secrets`` span replaced by ``placeholder``.

    Overlapping spans are merged into one placeholder. ``redacted`` is null if there is nothing to
    redact, including for null or empty text. Other edge cases behave as in :func:`scan_secrets`.
    """

    def redact(text: str) -> tuple[str | None]:
        pieces, cursor = [], 0
        for span, _ in link_credential_parts(find_candidates(text), max_distance):
            if span.start >= cursor:
                pieces += text[cursor : span.start], placeholder
            cursor = max(cursor, span.end)
        return ("".join(pieces) + text[cursor:] if pieces else None,)

    return with_text_derived_columns(docs, redact, "redacted string")
