"""Read the raw cell text of an XLSX sheet. Styles, formulas and dates are not interpreted."""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

# Worksheet size limits of the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_SMALL_SHEET_BYTES = 2**20

# Exceptions raised by corrupt archives and malformed parts.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)


class Sheet(NamedTuple):
    """A sheet's name and its rows, from row 1 to the last non-empty row. Empty and error cells are None."""

    name: str
    rows: list[list[str | None]]


def read_sheet(content: bytes, preferred_sheet: str) -> Sheet:
    """Read the preferred sheet, falling back to the first. Raises one of ``READ_ERRORS`` for an invalid file."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        sheets = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )
        sheet = next(
            (sheet for sheet in sheets if sheet.get("name") == preferred_sheet),
            sheets[0],
        )
        (relationship_id,) = [
            value for attribute, value in sheet.items() if attribute.endswith("}id")
        ]
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _rich_text(item)
                for item in ElementTree.fromstring(archive.read(parts["sharedStrings"]))
            ]
        return Sheet(
            sheet.attrib["name"],
            _rows(_iter_row_elements(archive, parts[relationship_id]), shared_strings),
        )


def _read_relationships(archive: zipfile.ZipFile, source_part: str) -> dict[str, str]:
    """Return the parts referenced by ``source_part``, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(source_part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target_part = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target_part
    return parts


def _rich_text(element: ElementTree.Element) -> str:
    fragments = []
    for child in element:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(_rich_text(child))
    return "".join(fragments)


def _read_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
        if child.tag.endswith("}is"):
            return _rich_text(child)
    return None


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


def _iter_row_elements(
    archive: zipfile.ZipFile, sheet_part: str
) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements. Small sheets are parsed whole for speed; large ones are streamed to save memory."""
    with archive.open(sheet_part) as stream:
        if archive.getinfo(sheet_part).file_size <= _SMALL_SHEET_BYTES:
            yield from ElementTree.parse(stream).iterfind("{*}sheetData/*")
        else:
            yield from (
                element
                for _, element in ElementTree.iterparse(stream)
                if element.tag.endswith("}row")
            )


def _rows(
    row_elements: Iterator[ElementTree.Element], shared_strings: list[str]
) -> list[list[str | None]]:
    rows: dict[int, list[str | None]] = {}
    row_number = 0
    for element in row_elements:
        row_number = int(element.get("r", row_number + 1))
        cells, column_number = {}, 0
        for cell in element:
            column_number = (
                _column_number(cell.get("r", "").rstrip(string.digits))
                or column_number + 1
            )
            if text := _read_cell_text(cell, shared_strings):
                cells[column_number] = None if cell.get("t") == "e" else text
        element.clear()
        if cells:
            if row_number > MAX_ROWS or max(cells) > MAX_COLUMNS:
                raise ValueError(f"row {row_number} lies outside the sheet")
            rows[row_number] = [
                cells.get(number) for number in range(1, max(cells) + 1)
            ]
    return [rows.get(number, []) for number in range(1, max(rows, default=1) + 1)]
