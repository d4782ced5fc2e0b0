"""Read cell values from .xlsx worksheets as text. Styles and number formats are ignored."""

import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal, InvalidOperation
from functools import lru_cache
from itertools import batched, starmap
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by corrupt archives, malformed XML and broken references between parts.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)
# Number of digits in the largest value a spreadsheet can store.
_MOST_DIGITS = 309
_XML_BYTES_AT_ONCE = 1 << 16
_STRINGS_PER_PAGE = 64
_OPEN_PAGES = 1024
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class UnreadableWorkbookError(ValueError):
    """Raised when the content is not a complete, valid .xlsx workbook."""


def read_sheet_names(content: bytes) -> list[str]:
    """Return the sheet names of a valid workbook, in order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return [name for name, _ in _locate_parts(archive)[0]]


def iter_sheet_rows(
    content: bytes, tab: int = 0
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield a sheet's rows as ``(1-based row number, {0-based column index: text})``, skipping blank and error cells.

    Integers are returned as plain digits, other numbers as stored, booleans as ``True`` or ``False`` and formulas
    as their cached result. Corruption may not be detected until some rows have already been yielded.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheets, strings_path = _locate_parts(archive)
            _, sheet_path = sheets[tab]
            shared = _build_shared_string_lookup(
                starmap(
                    _extract_text,
                    (
                        _iter_elements(archive, strings_path, "*", "si")
                        if strings_path
                        else ()
                    ),
                )
            )
            row_number = 0
            for row, namespace in _iter_elements(
                archive, sheet_path, "*/{*}sheetData", "row"
            ):
                row_number = int(row.get("r", row_number + 1))
                yield row_number, _parse_row_cells(row, namespace, shared)
    except _DAMAGE as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _locate_parts(archive: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """Return the name and path of each sheet in workbook order, and the path of the shared strings part, if any."""
    part_paths = set(archive.namelist())
    root_rels = _read_relationships(archive, "") if "_rels/.rels" in part_paths else {}
    workbook_path = root_rels.get("officeDocument", "xl/workbook.xml")
    workbook_rels = _read_relationships(archive, workbook_path)
    sheet_elements = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )
    sheet_attrs = (
        {_local_name(name): value for name, value in sheet.attrib.items()}
        for sheet in sheet_elements
    )
    sheets = [
        (attrs.get("name", ""), workbook_rels.get(attrs.get("id"), ""))
        for attrs in sheet_attrs
    ]
    strings_path = workbook_rels.get("sharedStrings", "xl/sharedStrings.xml")
    return sheets, strings_path if strings_path in part_paths else None


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and relationship type."""
    directory, filename = posixpath.split(part_path)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            path
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, parent_path: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Stream ``(element, namespace)`` for each child of the element at ``parent_path`` that matches ``tag``.

    Children are removed from the tree as they are parsed, so it never holds more than one chunk of them.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part_path) as stream:
        chunk = None
        while chunk != b"":
            parser.feed(chunk := stream.read(_XML_BYTES_AT_ONCE))
            if (parent := document.find(parent_path)) is not None:
                parsed = parent[:-1] if chunk else parent[:]
                del parent[: len(parsed)]
                yield from (
                    (child, child.tag.removesuffix(tag))
                    for child in parsed
                    if _local_name(child.tag) == tag
                )
    parser.close()


def _build_shared_string_lookup(strings: Iterable[str]) -> Callable[[int], str]:
    """Build a lookup by index. Strings are stored in compressed pages, taking about as much space as in the file."""
    pages = [
        zlib.compress(json.dumps(page).encode(), 1)
        for page in batched(strings, _STRINGS_PER_PAGE)
    ]

    @lru_cache(_OPEN_PAGES)
    def load_page(page_index: int) -> list[str]:
        return json.loads(zlib.decompress(pages[page_index]))

    return lambda index: load_page(index // _STRINGS_PER_PAGE)[
        index % _STRINGS_PER_PAGE
    ]


def _parse_row_cells(
    row: Element, namespace: str, shared: Callable[[int], str]
) -> dict[int, str]:
    cells, column_index = {}, -1
    inline_tag = f"{namespace}is"
    value_tag = f"{namespace}v"
    for cell in row.findall(f"{namespace}c"):
        cell_ref = cell.get("r")
        column_index = (
            _column_index(cell_ref.rstrip("0123456789"))
            if cell_ref
            else column_index + 1
        )
        if (inline_string := cell.find(inline_tag)) is not None:
            text = _extract_text(inline_string, namespace)
        else:
            text = _parse_cell_value(
                cell.get("t", "n"), cell.findtext(value_tag), shared
            )
        if text:
            cells[column_index] = text
    return cells


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) % 32
    return column_number - 1


def _parse_cell_value(
    kind: str, value: str | None, shared: Callable[[int], str]
) -> str | None:
    if not value or kind == "e":
        return None
    if kind == "s":
        return shared(int(value))
    if kind == "b":
        return str(value.strip() in ("1", "true"))
    return _format_number(value) if kind == "n" else _unescape(value)


def _extract_text(item: Element, namespace: str) -> str:
    """Extract plain or rich text, excluding phonetic guides."""
    text = item.findtext(f"{namespace}t", "")
    if not text or len(item) > 1:
        text += "".join(
            run.findtext(f"{namespace}t", "") for run in item.findall(f"{namespace}r")
        )
    return _unescape(text)


def _format_number(raw_value: str) -> str:
    try:
        number = Decimal(raw_value)
    except InvalidOperation:
        return raw_value
    is_integer = (
        number.is_finite()
        and number.adjusted() < _MOST_DIGITS
        and number == number.to_integral_value()
    )
    return str(int(number)) if is_integer else raw_value


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
