"""Parse the cells of an .xlsx file's first sheet as strings. Runs on executors.

This module imports nothing else from the library, so it can be serialized with the task.
"""

import io
import posixpath
import re
from collections.abc import Collection, Iterator, Mapping
from datetime import date, timedelta
from xml.etree import ElementTree
from zipfile import ZipFile

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_records(
    content: bytes, header_aliases: Mapping[str, str], date_columns: Collection[str]
) -> tuple[list[str], Iterator[dict[str, str]]]:
    """Return the columns found in the header, and each data row as a column-to-string mapping.

    `header_aliases` maps lowercase headers to columns. Numbers in `date_columns` become ISO dates.
    """
    archive = ZipFile(io.BytesIO(content))
    sheet_path, shared_strings, epoch = _open_first_sheet(archive)
    rows = _read_rows(archive, sheet_path, shared_strings)
    positions: dict[str, int] = {}
    for position, (header, _) in next(rows, {}).items():
        if name := header_aliases.get(header.strip().lower()):
            positions.setdefault(name, position)

    def format_cell(name: str, text: str, is_number: bool) -> str:
        return (
            _serial_to_date(text, epoch) if is_number and name in date_columns else text
        )

    records = (
        {
            name: format_cell(name, *row[index])
            for name, index in positions.items()
            if index in row
        }
        for row in rows
    )
    return list(positions), records


def _open_first_sheet(archive: ZipFile) -> tuple[str, list[str], date]:
    """Return the first sheet's path in the archive, the shared strings and the date epoch."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    members, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        members[relationship.get("Id")] = member
        if relationship.get("Type").endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item)
                for item in ElementTree.fromstring(archive.read(member))
            ]
    sheet = workbook.find("{*}sheets/{*}sheet")
    relationship_id = next(
        value for key, value in sheet.attrib.items() if key.endswith("}id")
    )
    properties = workbook.find("{*}workbookPr")
    uses_1904_epoch = properties is not None and properties.get("date1904") in (
        "1",
        "true",
    )
    return (
        members[relationship_id],
        shared_strings,
        date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30),
    )


def _read_rows(
    archive: ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[dict]:
    """Yield each non-empty row as a mapping from column position to (text, is_number)."""
    for _, element in ElementTree.iterparse(archive.open(sheet_path)):
        if not element.tag.endswith("}row"):
            continue
        row, position = {}, 0
        for cell in element.findall("{*}c"):
            position = _parse_column_position(cell.get("r", "")) or position + 1
            cell_type = cell.get("t", "n")
            inline_string = cell.find("{*}is")
            text = (
                cell.findtext("{*}v")
                if inline_string is None
                else _parse_rich_text(inline_string)
            )
            if text and cell_type == "s":
                text = shared_strings[int(text)]
            if text:
                row[position] = (text, cell_type == "n")
        element.clear()
        if row:
            yield row


def _parse_rich_text(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") or item.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_position(address: str) -> int:
    position = 0
    for letter in address.rstrip("0123456789"):
        position = position * 26 + ord(letter) - ord("A") + 1
    return position


def _serial_to_date(serial: str, epoch: date) -> str:
    try:
        return (epoch + timedelta(days=float(serial))).isoformat()
    except (OverflowError, ValueError):
        return serial
