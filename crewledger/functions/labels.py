"""Categories and labels extracted from free text and file names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_substr,
    replace,
    substring_index,
    when,
)

from crewledger.functions.text import byte_slice

ANNUAL_LEAVE = "ANNUAL LEAVE"
DEFAULT_REASON = "FACULTY"

# Absence reasons in priority order, mapped to their English and Romanian keywords.
REASON_KEYWORDS = {
    "PROJECT": ("project", "presentation", "master"),
    "EXAM": ("exam", "test", "school", "university", "colocviu"),
    ANNUAL_LEAVE: ("leave", "vacanta", "concediu", "vacation"),
    "GRADUATION": ("graduation",),
}
REASONS = (*REASON_KEYWORDS, DEFAULT_REASON)

CLEAN_FILE_PREFIX = "Processed_"


def classify_reason(
    summary: Column,
    rules: Mapping[str, Sequence[str]] = REASON_KEYWORDS,
    default: str | None = DEFAULT_REASON,
) -> Column:
    """Return the first reason with a keyword that is a substring of the lowercased summary."""
    lowered = lower(summary)
    matches = [
        when(reduce(or_, map(lowered.contains, keywords)), reason)
        for reason, keywords in rules.items()
    ]
    return coalesce(*matches, lit(default))


def file_stem(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    extension = substring_index(file_name, ".", -1)
    stem = byte_slice(
        file_name, 1, octet_length(file_name) - octet_length(extension) - 1
    )
    return make_valid_utf8(when(extension == file_name, file_name).otherwise(stem))


def clean_file_name(report_name: Column) -> Column:
    """Return the file name for a meeting report's cleaned rows."""
    return concat(lit(CLEAN_FILE_PREFIX), file_stem(report_name), lit(".csv"))


def source_file_label(clean_name: Column) -> Column:
    """Extract the meeting label, such as ``ETL_Session2``, from a cleaned attendance file name."""
    return replace(file_stem(clean_name), lit(CLEAN_FILE_PREFIX))


def discipline_of(source_file: Column) -> Column:
    """Extract the prefix before the first ``_Session``; null if there is no match or no prefix."""
    return when(
        instr(source_file, "_Session") > 1, substring_index(source_file, "_Session", 1)
    )


def session_label_of(source_file: Column) -> Column:
    """Extract the first ``Session<n>`` from a meeting label; null if there is no match."""
    return regexp_substr(source_file, lit("Session[0-9]+"))
