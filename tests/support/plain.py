"""Pure Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
from datetime import datetime
from fractions import Fraction
from xml.sax.saxutils import unescape

from tests.support.exports import END, START, REPORT_HEADERS


def _parse_text_table(content):
    if content[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        raise ValueError("no byte-order mark")
    lines = re.split("\r\n|\n", content.decode("utf-16"))
    start_idx, end_idx = (
        [marker in line for line in lines].index(True) for marker in (START, END)
    )
    header, *body = csv.reader(
        filter(str.strip, lines[start_idx + 1 : end_idx]), delimiter="\t"
    )
    return [
        [cells[header.index(title)] for title in REPORT_HEADERS]
        for cells in [header, *body]
    ][1:]


def _parse_workbook_table(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    rel_id = next(
        (rel_id for name, rel_id in sheets if "Participant" in name), sheets[0][1]
    )
    target = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si><t.*?>(.*?)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = [
        {
            column: unescape(
                shared_strings[int(value)] if cell_type == "s" else value,
                {"&quot;": '"'},
            )
            for column, cell_type, value in re.findall(
                r'<c r="([A-Z]+)\d+" t="(\w+)">(?:<v>|<is><t.*?>)(.*?)</', row_xml
            )
        }
        for row_xml in re.findall("<row.*?</row>", parts[f"xl/{target}"])
    ]
    first_column = [row.get("A", "") for row in rows]
    header_idx = first_column.index("Name")
    end_idx = next((n for n, cell in enumerate(first_column) if END in cell), len(rows))
    columns = {title: column for column, title in rows[header_idx].items()}
    return [
        [row.get(columns.get(t), "") for t in REPORT_HEADERS]
        for row in rows[header_idx + 1 : end_idx]
    ]


def clean_report(file_name, content):
    """Return a report's cleaned rows, or None if the file should be quarantined."""
    stem, extension = file_name.rsplit(".", 1)

    def parse_timestamp(text):
        is_allowed_blank = extension == "xlsx" and not text
        return (
            None
            if is_allowed_blank
            else datetime.strptime(text, "%m/%d/%y, %I:%M:%S %p")
        )

    try:
        table = (
            _parse_text_table(content)
            if extension == "csv"
            else _parse_workbook_table(content)
        )
        parsed_rows = [
            (name, parse_timestamp(join), parse_timestamp(leave), *rest)
            for name, join, leave, *rest in table
        ]
    except (ValueError, zipfile.BadZipFile):
        return None
    cleaned_rows = []
    for *values, role in parsed_rows:
        if role.strip().lower() != "organizer":
            durations = (None, None)
            if values[1] and values[2]:
                elapsed = values[2] - values[1]
                durations = (
                    str(elapsed),
                    round(Fraction(int(elapsed.total_seconds()), 6)) / 10,
                )
            cleaned_rows.append(
                (
                    *(value or None for value in (*values, role.strip())),
                    *durations,
                    stem,
                )
            )
    return cleaned_rows


def clean_reports(records):
    """Map the name of each .csv or .xlsx file to its :func:`clean_report` result."""
    return {
        record["file_name"]: clean_report(record["file_name"], record["content"])
        for record in records
        if record["file_name"].endswith((".csv", ".xlsx"))
    }


def components(groups):
    """Map each node to its connected component, treating nodes in the same group as connected."""
    component_by_node = {}
    for group in groups:
        merged = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(merged, frozenset(merged)))
    return component_by_node
