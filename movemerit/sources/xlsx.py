"""Executor-side .xlsx parser that unzips a workbook and reads the cells of its first sheet."""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

# Row 1 of each file sets ``headers``, which is null if the file is unreadable. Data rows set
# ``cells`` and the per-cell numeric flags in ``numbers``, both in required header order.
SHEET_ROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("sheet_kind", pa.string()),
        ("source_row", pa.int32()),
        ("headers", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("numbers", pa.list_(pa.bool_())),
    ]
)

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_ROWS_PER_BATCH = 10_000

# Non-empty cells as (text, is_numeric), keyed by row number and then column number.
SheetCells = dict[int, dict[int, tuple[str, bool]]]


def sheet_rows(
    required: Callable[[str], Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (source_file, sheet_kind, file_bytes) into ``SHEET_ROW_SCHEMA`` batches.

    ``required`` returns the required headers for a sheet kind. A file missing any of them yields
    only its header row.
    """
    buffer: list[tuple] = []
    for batch in batches:
        for source_file, sheet_kind, content in zip(
            *batch.to_pydict().values(), strict=True
        ):
            try:
                rows = _align_rows_to_headers(
                    _read_first_sheet(content), required(sheet_kind)
                )
            except _CORRUPT_FILE_ERRORS:
                rows = [(1, None, None, None)]
            buffer += [(source_file, sheet_kind, *row) for row in rows]
            if len(buffer) >= _ROWS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer = []
    if buffer:
        yield _to_record_batch(buffer)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=SHEET_ROW_SCHEMA)


def _align_rows_to_headers(sheet: SheetCells, required: Sequence[str]) -> list[tuple]:
    """Return the last four ``SHEET_ROW_SCHEMA`` fields for each row.

    Duplicate headers resolve to their first occurrence.
    """
    column_by_header: dict[str, int] = {}
    for column_number, (header, _) in sheet.pop(1, {}).items():
        column_by_header.setdefault(header, column_number)
    rows = [(1, list(column_by_header), None, None)]
    if required and column_by_header.keys() >= set(required):
        for row_number, row in sheet.items():
            cells = (
                row.get(column_by_header[header], (None, False)) for header in required
            )
            rows.append((row_number, None, *zip(*cells, strict=True)))
    return rows


def _read_first_sheet(content: bytes) -> SheetCells:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, strings_path = _resolve_part_paths(archive)
        shared_strings = (
            list(map(_extract_text, _iter_elements(archive, strings_path, "si")))
            if strings_path
            else []
        )
        sheet, row_number = {}, 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number < 2**31:
                raise ValueError(f"no sheet has a row {row_number}")
            sheet[row_number], column_number, namespace = {}, 0, _get_namespace(row)
            for cell in row.findall(namespace + "c"):
                column_number = (
                    _column_letters_to_number(cell.get("r", "").rstrip(string.digits))
                    or column_number + 1
                )
                cell_type, text = cell.get("t", "n"), cell.findtext(namespace + "v")
                if cell_type == "s" and text:
                    text = shared_strings[int(text)]
                elif cell_type == "inlineStr":
                    text = "".join(map(_extract_text, cell.findall(namespace + "is")))
                if text:
                    sheet[row_number][column_number] = (text, cell_type == "n")
        return sheet


def _resolve_part_paths(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings table.

    File names in the archive are arbitrary, so paths are resolved from the workbook relationships.
    """
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    paths = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths[rel_id], paths.get("sharedStrings")


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag
    with archive.open(path) as xml_file:
        for _, element in ElementTree.iterparse(xml_file):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.index("}") + 1]


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the plain or rich text of a string item, excluding phonetic hints."""
    namespace = _get_namespace(item)
    text = "".join(
        element.findtext(namespace + "t", "")
        for element in (item, *item.findall(namespace + "r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
