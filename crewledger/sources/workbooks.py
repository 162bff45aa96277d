"""Parse ``.xlsx`` files into grids of strings, the only read step Spark can't do natively."""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from crewledger.functions.parsing import CENTURY_PIVOT

_GRID_SCHEMA = "file_name string, grid array<array<string>>, error string"
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})\d+")

# Excel's built-in date format IDs, and the epochs of its 1900 and 1904 date systems.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def _parse_xml(xml: bytes) -> ElementTree.Element:
    """Parse XML and strip tag namespaces, since plain tag lookups are far faster than wildcards."""
    root = ElementTree.fromstring(xml)
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def _text(element: ElementTree.Element) -> str:
    text_nodes = element.findall("t")
    for run in element.findall("r"):
        text_nodes += run.findall("t")
    return "".join([node.text or "" for node in text_nodes])


def _column_number(address: str) -> int:
    number = 0
    for letter in _CELL_ADDRESS_PATTERN.fullmatch(address)[1]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.findall("numFmts/numFmt"):
        format_code = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", format_code, re.IGNORECASE):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = enumerate(styles.findall("cellXfs/xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _format_report_time(dt: datetime) -> str:
    """Format a timestamp as in text reports. Years outside the pivot window keep four digits."""
    year = f"{dt:%y}" if 0 <= dt.year - 1900 - CENTURY_PIVOT < 100 else dt.year
    time_of_day = (
        f"{(dt.hour - 1) % 12 + 1}:{dt:%M:%S} {'AM' if dt.hour < 12 else 'PM'}"
    )
    return f"{dt.month}/{dt.day}/{year}, {time_of_day}"


def _read_cell_text(
    cell: ElementTree.Element, shared: list[str], date_styles: set[str], epoch: datetime
) -> str | None:
    inline_string = cell.find("is")
    value = cell.findtext("v")
    cell_type = cell.get("t", "n")
    if inline_string is not None:
        return _text(inline_string)
    if value and cell_type == "s":
        return shared[int(value)]
    if value and cell_type == "d":
        return _format_report_time(datetime.fromisoformat(value.removesuffix("Z")))
    if value and cell_type == "n" and cell.get("s", "0") in date_styles:
        return _format_report_time(
            epoch + timedelta(seconds=round(float(value) * 86400))
        )
    return value


def _read_row_cells(
    row: ElementTree.Element, read_cell: Callable[[ElementTree.Element], str | None]
) -> list[str | None]:
    cells: list[str | None] = []
    for cell in row.findall("c"):
        if "r" in cell.attrib:
            cells += [None] * (_column_number(cell.get("r")) - 1 - len(cells))
        cells.append(read_cell(cell) or None)
    return cells


def _read_sheet_grid(content: bytes, sheet_hint: str) -> list[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(target: str) -> ElementTree.Element:
            name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            return _parse_xml(archive.read(name))

        rel_targets = {
            rel.get("Id"): rel.get("Target")
            for rel in read_part("_rels/workbook.xml.rels")
        }
        workbook = read_part("workbook.xml")
        sheets = workbook.findall("sheets/sheet")
        sheet = max(
            sheets, key=lambda candidate: sheet_hint in candidate.get("name", "")
        )
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        has_shared_strings, has_styles = (
            f"xl/{name}.xml" in archive.namelist()
            for name in ("sharedStrings", "styles")
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true") for p in workbook.findall("workbookPr")
        )
        read_cell = partial(
            _read_cell_text,
            shared=(
                [_text(item) for item in read_part("sharedStrings.xml")]
                if has_shared_strings
                else []
            ),
            date_styles=(
                _find_date_styles(read_part("styles.xml")) if has_styles else set()
            ),
            epoch=_EPOCH_1904 if uses_1904_epoch else _EPOCH,
        )
        return [
            _read_row_cells(row, read_cell)
            for row in read_part(rel_targets[rel_id]).findall("sheetData/row")
        ]


def _parse_workbooks(
    batches: Iterable[pa.RecordBatch], sheet_hint: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        string_type = batch.schema.field("file_name").type
        for name, content in zip(batch["file_name"], batch["content"]):
            grid = error = None
            try:
                grid = _read_sheet_grid(content.as_py(), sheet_hint)
            except MemoryError:
                raise
            except Exception as exc:
                # A corrupt archive can raise many exception types; none should block other files.
                error = f"unreadable workbook: {exc!r}"
            yield pa.record_batch(
                {
                    "file_name": pa.array([name], string_type),
                    "grid": pa.array([grid], pa.list_(pa.list_(string_type))),
                    "error": pa.array([error], string_type),
                }
            )


def scan_workbooks(files_df: DataFrame, sheet_hint: str) -> DataFrame:
    """Return one row per workbook, with the ``grid`` of one sheet or a parse ``error``.

    Reads the first sheet whose name contains ``sheet_hint``, falling back to the first sheet. Empty
    cells are null, and date cells use the timestamp format of text reports.
    """
    parse_batches = partial(_parse_workbooks, sheet_hint=sheet_hint)
    return files_df.select("file_name", "content").mapInArrow(
        parse_batches, _GRID_SCHEMA
    )


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
