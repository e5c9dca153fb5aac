"""Test helpers for building input tables and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens.sources import filesystem
from wagelens.sources.tables import SCHEMAS

# Force multiple partitions and shuffle joins even on small data, and use a time zone with daylight saving time.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Prague",
}


def to_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def load(data_dir, name):
    """Load an input table as a list of objects with one attribute per column."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def as_tuples(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(as_tuples(actual), key=_row_sort_key)
    expected = sorted(as_tuples(expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), round(value, 4))
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def build_workbook(rows=(), sheet_data=None, shared_strings=""):
    """Build an .xlsx file whose first worksheet, stored as sheet2.xml, contains `rows` or the raw XML `sheet_data`."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_number, row):
        return "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in zip("ABCDEFGH", row)
        )

    if sheet_data is None:
        sheet_data = "".join(
            f'<row r="{n}">{render_cells(n, row)}</row>'
            for n, row in enumerate(rows, 1)
            if row
        )
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def render_relationships(*targets):
        elements = [
            f'<Relationship Id="r{index}" Type="{relationships_ns}/{rel_type}" Target="{path}"/>'
            for index, (rel_type, path) in enumerate(targets)
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'

    notes_sheet_data = '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>7</v></c></row>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {main_ns} xmlns:r="{relationships_ns}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/sharedStrings.xml": f"<sst {main_ns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData>{notes_sheet_data}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def read_export_lines(store, name):
    """Read the lines of a CSV export in file order, keeping only the first header."""
    paths = sorted(Path(store.export_path(name)).glob("*.csv"))
    lines_per_file = [path.read_text(encoding="utf-8").splitlines() for path in paths]
    return lines_per_file[0][:1] + [
        line for lines in lines_per_file for line in lines[1:]
    ]


def get_file_mtimes(store):
    """Return the modification time of every file in the store, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.root).rglob("*")
        if path.is_file()
    }


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so `except Exception` cannot catch it."""


@contextmanager
def stopping_at(table, error=SimulatedCrash, after=0):
    """Inject a failure between writing and committing the files of `table`, and assert that the block raises."""
    original_create_once = filesystem.create_once
    call_counter = count()

    def create_once_or_fail(spark, path, text):
        if f"/{table}/" in path and next(call_counter) >= after:
            raise error(path)
        original_create_once(spark, path, text)

    with mock.patch.object(
        filesystem, "create_once", create_once_or_fail
    ), pytest.raises(BaseException, match=table):
        yield
