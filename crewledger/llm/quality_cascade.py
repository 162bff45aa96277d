"""Document quality filtering with a short-circuiting rule cascade.

Each rule is first profiled on a bounded sample. The rules are then ordered by documents rejected
per second, with each rule measured on the documents that pass the earlier ones (Babu et al.,
"Adaptive ordering of pipelined stream filters", 2004). Evaluation stops at the first rule that
rejects a document, and metrics are computed lazily. Rule order affects the cost of the job, never
which documents are kept. No text is shuffled apart from the sample.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from crewledger.llm.frames import bounded_sample, with_text_derived_columns

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPERCASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()


class TextMetrics(dict):
    """The metrics of one text, keyed by name, each computed on first access and cached."""

    def __missing__(self, name: str):
        self[name] = TEXT_METRICS[name](self)
        return self[name]


def _count_chars(characters: bytes, doc: TextMetrics) -> int:
    return len(doc["utf8"]) - len(doc["utf8"].translate(None, characters))


def _count_duplicate_lines(doc: TextMetrics) -> int:
    return len(doc["lines"]) - len(set(doc["lines"]))


def _count_words_in_repeated_trigrams(doc: TextMetrics) -> int:
    words = doc["words"]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


def _count_non_alpha_words(doc: TextMetrics) -> int:
    candidates = (word.decode() for word in doc["words"] if not word.islower())
    return sum(not any(map(str.isalpha, word)) for word in candidates)


# Words are split on ASCII whitespace. Lines are split on \n, and blank lines are ignored.
TEXT_METRICS: Mapping[str, Callable[[TextMetrics], object]] = {
    "utf8": lambda doc: doc["text"].encode(),
    "words": lambda doc: doc["utf8"].split(),
    "lines": lambda doc: [line for line in doc["utf8"].split(b"\n") if line.strip()],
    "n_words": lambda doc: len(doc["words"]),
    "n_lines": lambda doc: len(doc["lines"]),
    "word_chars": lambda doc: len(doc["text"]) - _count_chars(_WHITESPACE, doc),
    "n_symbols": lambda doc: _count_chars(_SYMBOLS, doc),
    "n_capitals": lambda doc: _count_chars(_UPPERCASE, doc),
    "n_digits": lambda doc: _count_chars(_DIGITS, doc),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_words_in_repeated_trigrams,
    "n_letterless_words": _count_non_alpha_words,
}

Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each rule is a predicate that returns True to reject a document.
BASE_RULES: Rules = {
    "too_few_words": lambda doc: doc["n_words"] < 50,
    "repeated_phrases": lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
}
DEFAULT_RULES: Rules = {
    **BASE_RULES,
    "repeated_lines": lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"],
    "many_symbols": lambda doc: 100 * doc["n_symbols"] > 20 * doc["n_words"],
    "mostly_capitals": lambda doc: 100 * doc["n_capitals"] > 50 * doc["word_chars"],
    "mostly_digits": lambda doc: 100 * doc["n_digits"] > 50 * doc["word_chars"],
    "odd_word_length": lambda doc: not 2
    <= doc["word_chars"] / max(1, doc["n_words"])
    <= 15,
    "few_real_words": lambda doc: 100 * doc["n_letterless_words"] > 30 * doc["n_words"],
}


class RuleEstimate(NamedTuple):
    """A rule's mean runtime and rejection rate on the sampled documents that pass earlier rules."""

    name: str
    seconds: float
    rejected: float


def order_rules(
    names: Sequence[str], timings: np.ndarray, rejections: np.ndarray
) -> list[RuleEstimate]:
    """Order rules greedily by rejection rate per unit cost, given (documents, rules) matrices.

    Rules that reject no additional documents come last, cheapest first.
    """
    plan = []
    pending = dict(enumerate(names))
    passing = np.ones(len(timings), bool)
    while pending:
        n_passing = max(1, passing.sum())
        cost, reject_rate = (
            timings[passing].sum(0) / n_passing,
            rejections[passing].sum(0) / n_passing,
        )
        priority = reject_rate / np.maximum(cost, 1e-12)
        best = max(pending, key=lambda idx: (priority[idx], -cost[idx]))
        plan.append(
            RuleEstimate(pending.pop(best), float(cost[best]), float(reject_rate[best]))
        )
        passing &= ~rejections[:, best]
    return plan


def plan_cascade(
    docs: DataFrame, rules: Rules = DEFAULT_RULES, sample_size: int = 1000
) -> list[RuleEstimate]:
    """Profile the rules on at most ``sample_size`` documents and return them in execution order."""

    def profile_rules(text: str) -> tuple[list[float], list[bool]]:
        timings, rejections = [], []
        for rule in rules.values():
            start_time = time.perf_counter()
            rejections.append(bool(rule(TextMetrics(text=text))))
            timings.append(time.perf_counter() - start_time)
        return timings, rejections

    sample = bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id")
    profiled = with_text_derived_columns(
        sample, profile_rules, "seconds array<double>, rejects array<boolean>"
    )
    results = np.array(profiled.select("seconds", "rejects").collect(), float)
    results = results.reshape(len(results), 2, len(rules))
    return order_rules(list(rules), results[:, 0], results[:, 1] > 0)


def apply_quality_rules(
    docs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``TEXT_METRICS`` counts listed in ``report``.

    ``rejected_by`` is the first rule in the cascade that rejects the document. It may vary between
    runs if several rules would reject it; ``kept`` is deterministic. Reported metrics are computed
    for every document, including those rejected early.

    Each row is evaluated independently on its full text, regardless of other columns, so duplicate
    rows are preserved. Null text is treated as empty, which the default rules reject. Empty input
    returns an empty result. Input columns with the same names as the added ones are overwritten.
    """
    cascade = [
        (step.name, rules[step.name]) for step in plan_cascade(docs, rules, sample_size)
    ]

    def evaluate_rules(text: str) -> tuple:
        doc = TextMetrics(text=text)
        rejected_by = next((name for name, rule in cascade if rule(doc)), None)
        return *(doc[name] for name in report), rejected_by is None, rejected_by

    fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_text_derived_columns(docs, evaluate_rules, ", ".join(fields))
