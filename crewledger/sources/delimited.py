"""Parsing of delimited text files whose schema varies from file to file.

Spark's CSV reader maps columns by position across a whole folder and provides no line numbers.
Exports differ in their columns, and imports number rows in file order, so this module resolves
each file's columns against its own header, using native Spark expressions.

Input is either whole files in a ``content`` column or numbered lines from :func:`read_csv_files`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from crewledger.functions.text import is_blank
from crewledger.operators.columns import compute_once
from crewledger.operators.joins import join_aggregate
from crewledger.session import materialize
from crewledger.sources.files import FileListing, read_files
from crewledger.sources.tables import is_table

_LINES_PER_CHUNK = 1000

# Matches an optional byte-order mark and any blank lines before the header.
_HEADER_PREFIX_PATTERN = r"\A\uFEFF?(?:\s*[\r\n])?"


def split_lines(text: Column) -> Column:
    """Split text into lines on CRLF, CR or LF."""
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return split(text, "\n")


def distribute_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each file's ``lines`` array into rows of zero-based ``line_no`` and ``line``.

    Rows are repartitioned in small chunks so that a very large file is parsed in parallel. A file
    with no lines yields one row with null ``line_no`` and ``line``.
    """
    exploded_lines = posexplode_outer("lines").alias("line_no", "line")
    lines_df = files_df.select("file_name", *passthrough_cols, exploded_lines)
    return lines_df.repartition("file_name", floor(col("line_no") / _LINES_PER_CHUNK))


def split_cells(line: Column, separator: str) -> Column:
    """Split a line into cells, preserving their quotes.

    A quoted cell ends where its quotes are balanced or, as a fallback, at the first quote followed
    by a separator. This keeps unescaped inner quotes from shifting later columns.
    """
    cell_end = f"(?={separator}|\\z)"
    balanced_pattern = f'"[^"]*+"(?:[^"{separator}]*+"[^"]*+")*+{cell_end}'
    unbalanced_pattern = f'".*?"{cell_end}'
    cell_pattern = (
        f"(?s){separator}({balanced_pattern}|{unbalanced_pattern}|[^{separator}]*+)"
    )
    return when(
        line.contains('"'),
        regexp_extract_all(concat(lit(separator), line), lit(cell_pattern)),
    ).otherwise(split(line, separator))


def cell_text(cell: Column) -> Column:
    """Unquote and unescape a cell. Empty cells, quoted or not, become null."""
    unquoted = substring(cell, 2, length(cell) - 2)
    return (
        when(~cell.startswith('"') & (octet_length(cell) > 0), cell)
        .when(cell.isin("", '""'), None)
        .when(cell.like('"%"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(cell)
    )


def column_index(header: Column, column_name: str) -> Column:
    """Return the first zero-based index of ``column_name``, or -1, for which ``get`` is null."""
    return (array_position(header, column_name) - 1).cast("int")


def _split_content_lines() -> Column:
    return split_lines(
        regexp_replace(col("content").cast("string"), _HEADER_PREFIX_PATTERN, "")
    )


def _is_export(file_name: str) -> bool:
    return file_name.endswith(".csv") or not file_name.startswith(("_", "."))


def read_csv_files(
    spark: SparkSession, location: str, extension: str = ""
) -> DataFrame:
    """Read the UTF-8 files at ``location`` that end in ``extension``, for :func:`scan_csv_files`.

    Files in a folder can be any size: each is read once, in blocks that are processed in parallel.
    They are returned as rows of ``file_name``, ``line_no`` (0 for the header), ``line`` and
    ``header_line``. Hidden files without a ``.csv`` extension, such as ``_SUCCESS``, are not
    exports and are skipped.
    """
    if is_table(location):
        return read_files(spark, location).filter(col("file_name").endswith(extension))
    listing = FileListing.of(spark, location).only(
        lambda name: _is_export(name) and name.endswith(extension)
    )
    lines_df = listing.scan("text").select(
        "file_name",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    if (ignored_df := listing.passed_over()) is not None:
        lines_df = lines_df.union(
            ignored_df.select("file_name", lit(0), posexplode(_split_content_lines()))
        )
    lines_df = materialize(lines_df)

    non_blank_line = when(~is_blank(col("line")), struct("position", "line"))
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"),
        F.min("position").alias("first"),
        F.min(non_blank_line).alias("top"),
    )
    # There is only one row per file block here, so the window partitions are small.
    file_window = Window.partitionBy("file_name")
    offset = (
        F.sum("lines").over(file_window.orderBy("block")) - col("lines") - col("first")
    )
    header_candidate = struct(
        (col("offset") + col("top.position")).alias("number"), "top.line"
    )
    blocks_df = (
        blocks_df.withColumn("offset", offset)
        .withColumn(
            "header",
            F.min(when(col("top").isNotNull(), header_candidate)).over(file_window),
        )
        .select("file_name", "block", "offset", "header")
    )
    return join_aggregate(lines_df, blocks_df, ["file_name", "block"]).select(
        "file_name",
        (col("offset") + col("position") - col("header.number")).alias("line_no"),
        "line",
        col("header.line").alias("header_line"),
    )


def scan_csv_files(
    files_df: DataFrame,
    columns: Mapping[str, str | int],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse UTF-8 CSV files into one row per non-blank line after the header.

    ``columns`` maps each output column to a header name or a zero-based index. Columns missing from
    a file are null. ``line_no`` starts at 1 on the line after the header, and each file's
    ``passthrough_cols`` are copied to all of its rows.
    """

    def add_column_indexes(df: DataFrame, header_line: Column) -> DataFrame:
        indexes = [
            (
                lit(source_col)
                if isinstance(source_col, int)
                else column_index(col("header"), source_col)
            )
            for source_col in columns.values()
        ]
        header = transform(split_cells(header_line, ","), cell_text)
        return df.withColumn("header", header).withColumn("indexes", array(*indexes))

    if "content" in files_df.columns:
        indexed_df = add_column_indexes(
            files_df.withColumn("lines", _split_content_lines()), get("lines", 0)
        )
        lines_df = distribute_lines(indexed_df, *passthrough_cols, "indexes")
    else:
        headers_df = add_column_indexes(
            files_df.select("header_line").distinct(), col("header_line")
        )
        lines_df = join_aggregate(files_df, headers_df.drop("header"), ["header_line"])
    lines_df = lines_df.filter((col("line_no") > 0) & ~is_blank(col("line")))
    cell_cols = (
        get("cells", get("indexes", i)).alias(name) for i, name in enumerate(columns)
    )
    split_df = lines_df.withColumn("cells", split_cells(col("line"), ","))
    quoted_df = split_df.select(
        "file_name", *passthrough_cols, col("line_no").cast("bigint"), *cell_cols
    )
    return compute_once(quoted_df, **{name: cell_text(col(name)) for name in columns})
