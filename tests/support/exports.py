"""Builders for raw export files. All names and addresses in the tests are synthetic."""

import io
import zipfile
from xml.sax.saxutils import escape

REPORT_HEADERS = [
    "Name",
    "First Join",
    "Last Leave",
    "In-Meeting Duration",
    "Email",
    "Participant ID (UPN)",
    "Role",
]
START = "2. Participants"
END = "3. In-Meeting Activities"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def make_participant(
    name, join="3/4/25, 10:00:05 AM", leave="3/4/25, 11:30:50 AM", role="Attendee"
):
    return [name, join, leave, "1h 30m", "someone@example.org", "id@example.org", role]


def grid(*participants, titles=REPORT_HEADERS, start=START, end=END):
    """Build a full report's cell grid. Rows after the end heading have no parseable timestamps."""
    activities = [[end], ["Name", "Join Time"], ["Ada Alder", "soon"]] if end else []
    return [
        ["1. Summary"],
        ["Title", "Demo"],
        [],
        [start],
        titles,
        *participants,
        [],
        *activities,
    ]


def make_text_report(cells, encoding="utf-16-le", newline="\r\n"):
    def quote_cell(cell):
        return '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\t') else cell

    lines = ("\t".join(map(quote_cell, row)) for row in cells)
    return ("\ufeff" + newline.join(lines)).encode(encoding)


def workbook(sheets, inline=False, from_1904=False):
    """Build .xlsx bytes from a mapping of sheet name to grid, omitting empty cells and rows.

    Each cell is a string or a ``(raw value, XML attributes)`` tuple. Styles 1 and 2 are date
    formats; style 3 is not.
    """
    shared_strings, buffer = [], io.BytesIO()

    def render_cell(address, value):
        if isinstance(value, tuple):
            return f'<c r="{address}" {value[1]}><v>{value[0]}</v></c>'
        content = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{content}</is></c>'
        shared_strings.append(f"<si>{content}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{chr(65 + n)}{row_number}", value)
            for n, value in enumerate(values)
            if value
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    with zipfile.ZipFile(buffer, "w") as archive:
        sheet_entries = relationships = ""
        for n, (name, cells) in enumerate(sheets.items()):
            body = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(cells, start=1)
            )
            archive.writestr(
                f"xl/worksheets/s{n}.xml",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>',
            )
            sheet_entries += f'<sheet name="{name}" sheetId="{n + 1}" r:id="link{n}"/>'
            relationships += (
                f'<Relationship Id="link{n}" Target="worksheets/s{n}.xml"/>'
            )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
            f"<sheets>{sheet_entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        if shared_strings:
            items = "".join(shared_strings)
            archive.writestr(
                "xl/sharedStrings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>'
            )
    return buffer.getvalue()


def write_files(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)
