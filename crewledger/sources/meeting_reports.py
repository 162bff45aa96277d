"""Extract the participant table from meeting reports.

Both scanners return one row per table line, with ``file_name``, ``line_no`` and the participant
columns as strings. The header is line 0, so a report with no attendees still produces a row. A
report without a valid table produces a single row with an ``error`` and a null line number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    forall,
    get,
    greatest,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from crewledger.functions.text import is_blank
from crewledger.operators.columns import compute_once
from crewledger.sources.delimited import (
    cell_text,
    column_index,
    distribute_lines,
    split_cells,
    split_lines,
)
from crewledger.sources.workbooks import scan_workbooks

TEXT_EXTENSION = ".csv"
WORKBOOK_EXTENSION = ".xlsx"

# Section headings that delimit the participant table, and the table's column headers.
SECTION_START = "2. Participants"
SECTION_END = "3. In-Meeting Activities"
PARTICIPANT_HEADERS = {
    "name": "Name",
    "first_join": "First Join",
    "last_leave": "Last Leave",
    "in_meeting_duration": "In-Meeting Duration",
    "email": "Email",
    "participant_id": "Participant ID (UPN)",
    "role": "Role",
}

# Matches valid UTF-16 bytes: a byte-order mark followed by either no surrogates (the fast path)
# or only correctly paired surrogates.
_VALID_UTF_16_PATTERN = (
    r"(?s)\A(?:(?:\xFF\xFE|\xFE\xFF)[^\xD8-\xDF]*"
    r"|\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


def _decode_utf_16(content: Column) -> Column:
    """Decode UTF-16, returning null for invalid input, on which ``decode`` would fail the job."""
    has_even_length = octet_length(content) % 2 == 0
    is_valid = has_even_length & decode(content, "ISO-8859-1").rlike(
        _VALID_UTF_16_PATTERN
    )
    return when(is_valid, decode(content, "UTF-16"))


def _first_position(array_col: str, predicate: Callable[[Column], Column]) -> Column:
    """Return the one-based position of the first matching element, or 0 if none matches."""
    return array_position(transform(array_col, predicate), True).cast("int")


def _slice_between(array_col: str, start: Column, end: Column) -> Column:
    return F.slice(array_col, greatest(start, lit(1)), greatest(end - start, lit(0)))


def _extract_table_lines(tables_df: DataFrame) -> DataFrame:
    """Explode each valid table into lines, with column ``indexes`` resolved from its own header."""
    header = col("header")
    indexes = array(
        *(column_index(header, name) for name in PARTICIPANT_HEADERS.values())
    )
    valid_lines = when(col("error").isNull(), col("lines"))
    return distribute_lines(
        tables_df.withColumns({"indexes": indexes, "lines": valid_lines}),
        "error",
        "indexes",
    )


def _map_cells_to_columns(lines_df: DataFrame, cells: Column) -> DataFrame:
    participant_cols = (
        get("cells", get("indexes", i)).alias(name)
        for i, name in enumerate(PARTICIPANT_HEADERS)
    )
    return lines_df.withColumn("cells", cells).select(
        "file_name", "line_no", "error", *participant_cols
    )


def scan_report_text(files_df: DataFrame) -> DataFrame:
    """Parse ``.csv`` reports: tab-separated UTF-16 with both headings and all seven columns."""
    start, end = col("start"), col("end")
    section_lines = F.filter(
        _slice_between("lines", start + 1, end), lambda line: ~is_blank(line)
    )
    missing_cols = array_except(lit(list(PARTICIPANT_HEADERS.values())), "header")
    error = (
        when(start.isNull(), "not UTF-16 text with a byte-order mark")
        .when(start == 0, f"no heading '{SECTION_START}'")
        .when(end == 0, f"no heading '{SECTION_END}'")
        .when(col("header").isNull(), "no header")
        .when(
            size(missing_cols) > 0,
            concat(lit("missing columns: "), array_join(missing_cols, ", ")),
        )
    )
    tables_df = (
        files_df.filter(col("file_name").endswith(TEXT_EXTENSION))
        .select("file_name", split_lines(_decode_utf_16(col("content"))).alias("lines"))
        .withColumns(
            {
                "start": _first_position(
                    "lines", lambda line: line.contains(SECTION_START)
                ),
                "end": _first_position(
                    "lines", lambda line: line.contains(SECTION_END)
                ),
            }
        )
        .withColumn("lines", section_lines)
        .withColumn("header", transform(split_cells(get("lines", 0), "\t"), cell_text))
        .withColumn("error", error)
    )
    quoted_df = _map_cells_to_columns(
        _extract_table_lines(tables_df), split_cells(col("line"), "\t")
    )
    return compute_once(
        quoted_df, **{name: cell_text(col(name)) for name in PARTICIPANT_HEADERS}
    )


def scan_report_workbook(files_df: DataFrame) -> DataFrame:
    """Parse ``.xlsx`` reports. Missing columns are null, and the end heading is optional."""
    start, end = col("start"), col("end")
    table_end = when(end > 0, end).otherwise(size("grid") + 1)
    workbooks_df = files_df.filter(col("file_name").endswith(WORKBOOK_EXTENSION))
    tables_df = (
        scan_workbooks(workbooks_df, sheet_hint="Participant")
        .withColumns(
            {
                "start": _first_position(
                    "grid", lambda cells: get(cells, 0) == PARTICIPANT_HEADERS["name"]
                ),
                "end": _first_position(
                    "grid", lambda cells: get(cells, 0).contains(SECTION_END)
                ),
            }
        )
        .withColumns(
            {
                "header": get("grid", start - 1),
                "lines": F.filter(
                    _slice_between("grid", start, table_end),
                    lambda cells: ~forall(cells, is_blank),
                ),
                "error": coalesce("error", when(start == 0, "no header")),
            }
        )
    )
    return _map_cells_to_columns(_extract_table_lines(tables_df), col("line"))
