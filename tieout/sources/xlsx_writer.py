"""The .xlsx form of sheets of text, numbers and booleans, under bold, frozen header rows with a filter.

Rows become XML as a column expression. Python only puts the finished rows into the archive.
"""

import zipfile
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

# The limits of the format.
MAX_SHEET_ROWS = 1_048_576
MAX_CELL_CHARS = 32_767
_EXACT_NUMBER_LIMIT = 10**15

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_CONTENT_TYPES_XML = (
    f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
    f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>{{sheets}}</Types>'
)
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts><font><sz val="11"/></font><font><b/><sz val="11"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf fontId="1" applyFont="1"/></cellXfs></styleSheet>'
)
_BEFORE_TEXT = ' t="inlineStr"><is><t xml:space="preserve">'
_AFTER_TEXT = "</t></is></c>"
_INVALID_XML_CHAR_PATTERN = (
    r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)
# A bare carriage return would be read back as a line feed.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Spreadsheets read _x0041_ as an escaped character, so text that looks like it has to be escaped itself.
_ESCAPE_PREFIX_PATTERN = "_(?=x[0-9A-Fa-f]{4}_)"
# Archives need wider size fields from 2 GiB on, and some spreadsheet programs reject those where they are not needed.
_LARGE_PART_BYTES = 2_000_000_000


@dataclass(frozen=True)
class SheetSpec:
    """Everything about a sheet but its data."""

    name: str
    header_rows: Sequence[Sequence[str | None]]
    widths: Sequence[float]


def row_xml(number: Column, values: Sequence[tuple[Column, DataType]]) -> Column:
    """The XML of sheet row ``number``. Characters that XML forbids are dropped, and text is cut to the cell limit."""
    number = number.cast("string")
    cells = (
        F.concat(
            F.lit(f'<c r="{_column_letters(column)}'),
            number,
            F.lit('"'),
            _cell(value, data_type),
        )
        for column, (value, data_type) in enumerate(values)
    )
    return F.concat_ws(
        "", F.lit('<row r="'), number, F.lit('">'), *cells, F.lit("</row>")
    )


def write_workbook(
    target: BinaryIO, sheets: Iterable[tuple[SheetSpec, Iterable[str], int]]
) -> None:
    """Stream sheets into ``target``, each with its pieces of :func:`row_xml` and their size in bytes."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        tabs, links, types = [], [], []
        for number, (sheet, rows, size) in enumerate(sheets, 1):
            part = f"worksheets/sheet{number}.xml"
            with archive.open(
                f"xl/{part}", "w", force_zip64=size > _LARGE_PART_BYTES
            ) as stream:
                for xml in chain(
                    [_sheet_header_xml(sheet)], rows, [_sheet_footer_xml(sheet)]
                ):
                    stream.write(xml.encode())
            tabs.append(
                f'<sheet name={quoteattr(sheet.name)} sheetId="{number}" r:id="rId{number}"/>'
            )
            links.append(("worksheet", part))
            types.append(
                f'<Override PartName="/xl/{part}" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>'
            )
        parts = {
            "[Content_Types].xml": _CONTENT_TYPES_XML.format(sheets="".join(types)),
            "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
            "xl/_rels/workbook.xml.rels": _relationships_xml(
                [*links, ("styles", "styles.xml")]
            ),
            "xl/styles.xml": _STYLES_XML,
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"<sheets>{''.join(tabs)}</sheets></workbook>",
        }
        for name, xml in parts.items():
            archive.writestr(name, xml)


def _cell(value: Column, data_type: DataType) -> Column:
    """A cell after its address, or null for a blank one. A number that a sheet cannot hold exactly becomes text."""
    text = value.cast("string")
    as_text = F.concat(F.lit(_BEFORE_TEXT), _escape_cell_text(text), F.lit(_AFTER_TEXT))
    match data_type:
        case BooleanType():
            return F.concat(
                F.lit(' t="b"><v>'), value.cast("int").cast("string"), F.lit("</v></c>")
            )
        case NumericType():
            is_exact = value.between(-_EXACT_NUMBER_LIMIT, _EXACT_NUMBER_LIMIT)
            return F.when(
                is_exact, F.concat(F.lit("><v>"), text, F.lit("</v></c>"))
            ).otherwise(as_text)
        case _:
            return as_text


def _escape_cell_text(text: Column) -> Column:
    """The escaped text, or null for a blank cell. Most text is plain, and skips all replacing."""
    escaped = F.substring(
        F.regexp_replace(text, _INVALID_XML_CHAR_PATTERN, ""), 1, MAX_CELL_CHARS
    )
    escaped = F.regexp_replace(escaped, _ESCAPE_PREFIX_PATTERN, "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    is_plain = text.rlike(rf"\A[ -~&&[^<>_&]]{{1,{MAX_CELL_CHARS}}}\z")
    return F.when(is_plain, text).when(
        ~text.rlike(rf"\A{_INVALID_XML_CHAR_PATTERN}*+\z"), escaped
    )


def _sheet_header_xml(sheet: SheetSpec) -> str:
    headers = len(sheet.header_rows)
    xml = [
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetViews><sheetView workbookViewId="0">'
        f'<pane ySplit="{headers}" topLeftCell="A{headers + 1}" activePane="bottomLeft" state="frozen"/>'
        "</sheetView></sheetViews><cols>"
    ]
    for column, width in enumerate(sheet.widths, 1):
        xml.append(
            f'<col min="{column}" max="{column}" width="{width:.1f}" customWidth="1"/>'
        )
    xml.append("</cols><sheetData>")
    for number, titles in enumerate(sheet.header_rows, 1):
        cells = (
            f'<c r="{_column_letters(column)}{number}" s="1"{_BEFORE_TEXT}{escape(title)}{_AFTER_TEXT}'
            for column, title in enumerate(titles)
            if title
        )
        xml.append(f'<row r="{number}">{"".join(cells)}</row>')
    return "".join(xml)


def _sheet_footer_xml(sheet: SheetSpec) -> str:
    last_header = len(sheet.header_rows)
    last_column = _column_letters(len(sheet.widths) - 1)
    return f'</sheetData><autoFilter ref="A{last_header}:{last_column}{last_header}"/></worksheet>'


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    links = (
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for number, (kind, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{"".join(links)}</Relationships>'


def _column_letters(column: int) -> str:
    higher, last = divmod(column, 26)
    return (_column_letters(higher - 1) if higher else "") + chr(ord("A") + last)
