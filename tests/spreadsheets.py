"""Helpers to build small, realistic .xlsx files and read them with a naive reference parser."""

import html
import io
import re
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(rows, use_shared_strings=True):
    """Return the bytes of an .xlsx file whose first worksheet contains ``rows``.

    That worksheet is stored second in the archive. ``rows`` maps row numbers to lists of
    cells, each of which is None, a number, a string, or a tuple of rich text runs.
    """
    shared_strings = []

    def render_cell(ref, value):
        if isinstance(value, int | float):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if isinstance(value, tuple):
            text = "".join(f"<r><t>{escape(run)}</t></r>" for run in value)
            text += "<rPh><t>phonetic hint</t></rPh>"
        else:
            text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        refs = (
            f"{'A' * (index // 26)}{chr(65 + index % 26)}{row_number}"
            for index in range(52)
        )
        cells = (
            render_cell(ref, v)
            for ref, v in zip(refs, values, strict=False)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_sheet(sheet_rows):
        body = "".join(
            render_row(row_number, values) for row_number, values in sheet_rows.items()
        )
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"

    targets = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/tab.xml"),
    }
    if use_shared_strings:
        targets["c"] = ("sharedStrings", "texts.xml")
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in targets.items()
    )
    sheets_xml = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr("xl/worksheets/sheet1.xml", render_sheet({1: ["second tab"]}))
        archive.writestr("xl/tab.xml", render_sheet(rows))
        archive.writestr(
            "xl/texts.xml", f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()


def parse_cells_with_regex(content):
    """Parse the first worksheet into ``{row: {column letters: (text, is_numeric)}}`` with regexes."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = {}
    for column, row, cell_xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"(.*?)</c>', parts[f"xl/{path}"]
    ):
        text = extract_text(
            shared_strings[int(extract_text(cell_xml))]
            if cell_xml.startswith(' t="s"')
            else cell_xml
        )
        rows.setdefault(int(row), {})[column] = (
            text or None,
            not cell_xml.startswith(" t="),
        )
    return rows
