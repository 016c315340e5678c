"""Builders for small XLSX files, and a naive reference reader for validating the library's reader."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COLUMNS = [*LETTERS, *(first + second for first in LETTERS for second in LETTERS)]


def build_package(
    sheets: dict[str, str], shared_strings: str = "", **part_overrides: str
) -> bytes:
    """Build an XLSX file from the ``sheetData`` content of each sheet and the shared string items."""

    def build_rels_xml(*relationships):
        items = "".join(
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{items}</Relationships>'

    indexed_sheets = list(enumerate(sheets))
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="s{n}"/>'
        for n, name in indexed_sheets
    )
    parts = {
        "_rels/.rels": build_rels_xml(("book", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("strings", "sharedStrings", "/xl/sharedStrings.xml"),
            *(
                (f"s{n}", "worksheet", f"worksheets/sheet{9 - n}.xml")
                for n, _ in indexed_sheets
            ),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for n, name in indexed_sheets:
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{9 - n}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in (parts | part_overrides).items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook(sheet_name: str, header_row: int, rows: list[list]) -> bytes:
    """Build an XLSX file with an unrelated sheet, then a sheet with a title and ``rows`` starting at ``header_row``."""
    shared_strings, xml_rows = {}, []
    for row_no, row in [(1, ["Title"]), *enumerate(rows, header_row)]:
        cells = []
        for column_index, value in enumerate(row):
            address = f"{COLUMNS[column_index]}{row_no}"
            if isinstance(value, str) and column_index % 2:
                cells.append(
                    f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif isinstance(value, str):
                cells.append(
                    f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{address}"><v>{value}</v></c>')
        xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    return build_package(
        {"Notes": "", sheet_name: "".join(xml_rows)}, shared_strings_xml
    )


def read_grid(content: bytes, sheet_name: str) -> dict[int, dict[int, str]] | None:
    """Return a sheet's non-empty cells keyed by row and column, or None if the sheet does not exist."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for item in node.getElementsByTagName(tag)
            for child in item.childNodes
        )

    sheet_rel_ids = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id")
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
    if sheet_name not in sheet_rel_ids:
        return None
    relationships = {
        item.getAttribute("Id"): item
        for item in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    grid = {}
    for cell in find_elements(
        "xl/"
        + relationships[sheet_rel_ids[sheet_name]]
        .getAttribute("Target")
        .removeprefix("/xl/"),
        "c",
    ):
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") + get_text(cell, "t")
        )
        column_letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        if value:
            grid.setdefault(int(row_no), {})[COLUMNS.index(column_letters) + 1] = value
    return grid
