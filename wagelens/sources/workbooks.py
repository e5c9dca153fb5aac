"""Parse the first sheet of stored .xlsx workbooks, for which Spark has no built-in reader."""

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_TYPE = pa.list_(pa.struct({"number": pa.int64(), "cells": pa.list_(pa.string())}))
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}(?=[0-9])")
# XLSX escapes control characters, and underscores that could start an escape sequence, as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_MAX_ROW_NUMBER = 2**32


def first_sheet_rows(content: Column) -> Column:
    """Return the first sheet's rows, each with a one-based `number` and raw `cells` starting at column A.

    Returns null if the content is not a valid, complete .xlsx workbook.
    """

    @F.arrow_udf(from_arrow_type(_ROWS_TYPE))
    def read_workbooks(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _try_parse_workbook(workbook) if workbook else None
                for workbook in contents.to_pylist()
            ],
            _ROWS_TYPE,
        )

    return read_workbooks(content)


def _try_parse_workbook(content: bytes) -> list | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _parse_first_sheet(archive)
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any exception, from the archive, its codecs, the XML or a missing part.
        return None


def _parse_first_sheet(archive: zipfile.ZipFile) -> list:
    workbook_path = next(
        path
        for rel_type, path in _read_relationships(archive, "").values()
        if rel_type == "officeDocument"
    )
    relationships = _read_relationships(archive, workbook_path)
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = workbook.find(f"{namespace}sheets")[0]
    _, sheet_path = relationships[
        next(value for name, value in first_sheet.items() if name.endswith("}id"))
    ]
    shared_strings = [
        _parse_rich_text(item, namespace)
        for rel_type, path in relationships.values()
        if rel_type == "sharedStrings"
        for item in ElementTree.fromstring(archive.read(path)).findall(f"{namespace}si")
    ]
    rows = {}
    row_number = 0
    row_tag = f"{namespace}row"
    with archive.open(sheet_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == row_tag:
                row_number = int(element.get("r", row_number + 1))
                if not 0 < row_number <= _MAX_ROW_NUMBER:
                    raise ValueError(f"impossible row number {row_number}")
                rows[row_number] = _parse_cells(element, namespace, shared_strings)
                element.clear()
    return sorted(rows.items())


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    parent_dir, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(parent_dir, "_rels", f"{name}.rels"))
    )
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(parent_dir, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in relationships
    }


def _parse_cells(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> list[str | None]:
    values, column = {}, 0
    for cell in row:
        column = _column_number(cell_ref) if (cell_ref := cell.get("r")) else column + 1
        if raw_value := cell.findtext(f"{namespace}v"):
            values[column] = (
                shared_strings[int(raw_value)] if cell.get("t") == "s" else raw_value
            )
        elif (inline_string := cell.find(f"{namespace}is")) is not None:
            values[column] = _parse_rich_text(inline_string, namespace)
    return [values.get(column) for column in range(1, max(values, default=0) + 1)]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in _COLUMN_LETTERS.match(cell_ref.upper()).group():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the unescaped text of a string item, stored either as plain text or as rich text runs."""
    text = "".join(
        [
            part.findtext(f"{namespace}t", "")
            for part in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match.group(1), 16)), text)
