"""Write minimal .xlsx workbooks for tests."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class SharedString(int):
    """A cell value that is an index into the workbook's shared string table."""


def write_workbook(
    path: Path,
    rows: Sequence[Sequence],
    shared: Sequence[str] = (),
    from_1904: bool = False,
) -> None:
    """Write `rows` to the first sheet (stored as sheet2.xml). `shared` holds shared string XML."""
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def render_cell_content(value) -> str:
        if isinstance(value, str):
            return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        if isinstance(value, (bool, SharedString)):
            return f't="{"b" if isinstance(value, bool) else "s"}"><v>{int(value)}</v>'
        return f"><v>{(value - epoch).days if isinstance(value, date) else value}</v>"

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        rendered_rows = [
            "".join(
                f'<c r="{chr(ord("A") + column_index)}{row_number}" {render_cell_content(value)}</c>'
                for column_index, value in enumerate(row)
                if value is not None
            )
            for row_number, row in enumerate(sheet_rows, start=1)
        ]
        body = "".join(f"<row>{cells_xml}</row>" for cells_xml in rendered_rows)
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"

    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet r:id="data"/><sheet r:id="notes"/></sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            "<Relationships>"
            f'<Relationship Id="notes" Type="{_RELATIONSHIPS_NS}/worksheet" Target="sheet1.xml"/>'
            f'<Relationship Id="data" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/sheet2.xml"/>'
            f'<Relationship Id="texts" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="texts.xml"/>'
            "</Relationships>",
        )
        archive.writestr("xl/sheet1.xml", render_sheet([["nota"], ["no importar"]]))
        archive.writestr("xl/sheet2.xml", render_sheet(rows))
        items = "".join(f"<si>{fragment}</si>" for fragment in shared)
        archive.writestr("xl/texts.xml", f"<sst {_MAIN_XMLNS}>{items}</sst>")
